"""Line rules for block-structured listing files.

A listing file is a sequence of blocks, each closed by a separator line. Every
line is tried against every rule; a rule must match the whole line (Java regex
semantics: case-sensitive, greedy, ``.`` stops at line terminators, ``\\d`` is
ASCII) and then sets its fields to its capture groups, trimmed of characters up
to U+0020. When two rules set the same field on one line, the later rule wins.

Rules are data: callers may pass their own tuple of :class:`LineRule` to parse
other block-structured text. Each rule may name cheap literal tests (``contains``
and ``endswith``) that every matching line must pass; they run before the
regular expression and keep long lines away from the backtracking patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardlens.functions.text import trim_controls

# The block separator: 14 dashes, a plus sign and 59 dashes.
SEPARATOR = "-" * 14 + "+" + "-" * 59


@dataclass(frozen=True)
class LineRule:
    name: str
    pattern: str
    fields: tuple[str, ...]
    contains: tuple[str, ...] = ()
    endswith: str | None = None
    key_group: int | None = None

    @property
    def whole_line(self) -> str:
        """The pattern anchored at both ends of the line."""
        return r"\A(?:" + self.pattern + r")\z"

    def _guarded(self, line: Column, test: Column, otherwise: Column) -> Column:
        for literal in reversed(self.contains):
            test = F.when(line.contains(literal), test).otherwise(otherwise)
        if self.endswith is not None:
            test = F.when(line.endswith(self.endswith), test).otherwise(otherwise)
        return test

    def matches(self, line: Column) -> Column:
        """Whether the rule matches the whole line (after the cheap literal tests)."""
        return self._guarded(line, line.rlike(self.whole_line), F.lit(False))

    def key_text(self, line: Column) -> Column:
        """The raw ``key_group`` capture ('' when the rule does not match).

        ``key_group`` names a group that is never empty on a match, so a
        non-empty value is the match test itself and the regular expression
        runs once for both.
        """
        return self._guarded(line, F.regexp_extract(line, self.whole_line, self.key_group), F.lit(""))

    def group(self, line: Column, index: int) -> Column:
        """Capture group ``index``, trimmed of characters up to U+0020."""
        return trim_controls(F.regexp_extract(line, self.whole_line, index))


# The listing line rules, in the order they are applied (regex and the field
# each capture group fills):
#   phone_name   .(\d{3}-\d{3}-\d{4}).*\| (.*)                      phone, name
#   place_range  .*\| (.*), ([A-Z]{2}) .*\((\d{4})-(\d{4})\)          city, state, start, end
#   place_year   .*\| (.*), ([A-Z]{2}) .*\((\d{4})\)                  city, state, start
#   year         .*\((\d{4})\)                                        start
#   year_range   .*\((\d{4})-(\d{4})\)                                start, end
#   software     .*SOFTWARE \| (.*)                                   software
#   sysop        .*SYSOP \| (.*)                                      sysop
LISTING_RULES: tuple[LineRule, ...] = (
    LineRule("phone_name", r".(\d{3}-\d{3}-\d{4}).*\| (.*)", ("phone", "name"), contains=("| ",), key_group=1),
    LineRule(
        "place_range",
        r".*\| (.*), ([A-Z]{2}) .*\((\d{4})-(\d{4})\)",
        ("city", "state", "start", "end"),
        contains=("| ", ", "),
        endswith=")",
        key_group=3,
    ),
    LineRule(
        "place_year",
        r".*\| (.*), ([A-Z]{2}) .*\((\d{4})\)",
        ("city", "state", "start"),
        contains=("| ", ", "),
        endswith=")",
        key_group=3,
    ),
    LineRule("year", r".*\((\d{4})\)", ("start",), endswith=")", key_group=1),
    LineRule("year_range", r".*\((\d{4})-(\d{4})\)", ("start", "end"), endswith=")", key_group=1),
    LineRule("software", r".*SOFTWARE \| (.*)", ("software",), contains=("SOFTWARE | ",)),
    LineRule("sysop", r".*SYSOP \| (.*)", ("sysop",), contains=("SYSOP | ",)),
)


def rule_fields(rules: tuple[LineRule, ...]) -> tuple[str, ...]:
    """Fields the rules can set, in first-mention order."""
    seen: list[str] = []
    for rule in rules:
        for field in rule.fields:
            if field not in seen:
                seen.append(field)
    return tuple(seen)


def match_column(rule: LineRule) -> str:
    """Name of the helper column holding a rule's match flag."""
    return f"_m_{rule.name}"


def key_column(rule: LineRule) -> str:
    """Name of the helper column holding a rule's key-group capture."""
    return f"_k_{rule.name}"


def field_values(
    line: Column, rules: tuple[LineRule, ...], match_cols: dict[str, Column], key_cols: dict[str, Column] | None = None
) -> dict[str, Column]:
    """Per field, the value the line sets: the last matching rule wins.

    ``match_cols`` maps a rule name to an already computed match flag and
    ``key_cols`` to an already extracted key group, so no regular expression
    runs twice for the same group.
    """
    key_cols = key_cols or {}
    values: dict[str, Column] = {}
    for field in rule_fields(rules):
        candidates = []
        for rule in reversed(rules):
            if field in rule.fields:
                group = rule.fields.index(field) + 1
                if rule.key_group == group and rule.name in key_cols:
                    value = trim_controls(key_cols[rule.name])
                else:
                    value = rule.group(line, group)
                candidates.append(F.when(match_cols[rule.name], value))
        values[field] = F.coalesce(*candidates) if len(candidates) > 1 else candidates[0]
    return values
