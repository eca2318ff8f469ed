"""Secrets in texts: known forms, and strings that look random.

Random strings are found by entropy. Every candidate (a long run of key-like
characters) is measured per character class by a sliding window whose character
counts are updated as it moves. Windows above the entropy limit of their class
join to spans. Harmless parts of a candidate are cut out first, and what is left
is passed over only if all of it is words.
"""

from __future__ import annotations

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms: kind, pattern, the group that is measured and its least length.
KNOWN_FORMS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)


class CharacterClass(NamedTuple):
    """Strings of one alphabet: a random one has at least ``least_bits`` of entropy per character of a window."""

    kind: str
    pattern: re.Pattern
    window: int
    least_bits: float


#: Upper-case hex, and base64 text. Words and paths written together stay below these limits.
CLASSES = (
    CharacterClass("entropy_hex", re.compile(r"(?<![0-9A-Za-z])[0-9A-F]{32,}(?![0-9A-Za-z])"), 32, 3.0),
    CharacterClass("entropy_base64", re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}"), 24, 3.9),
)
#: A character before its successor, in the alphabets and digits.
_FOLLOWED = "|".join(f"{a}(?={b})" for run in (ascii_lowercase, ascii_uppercase, digits) for a, b in zip(run, run[1:]))
#: Harmless parts of high entropy: identifiers in UUID form, alphabets written out.
HARMLESS = re.compile(
    r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])"
    rf"|(?:{_FOLLOWED}){{7,}}."
)
#: Paths and names of several words, also in camel case.
_WORD = r"(?:[A-Z]?[a-z]+(?:[A-Z]{1,4}[a-z]{2,}|By|To|Of|In|Is|On|At|As|Or|If|Id|No)*|[0-9]{1,4})"
WORDS = re.compile(rf"[/_-]?{_WORD}(?:[/_-]{_WORD})*[/_-]?")


def suspect_parts(candidate: str) -> list[tuple[int, str]]:
    """The parts of a candidate, with their places, that are neither harmless, nor words, nor letters of one case."""
    cuts = [(0, 0), *(match.span() for match in HARMLESS.finditer(candidate)), (len(candidate), len(candidate))]
    parts = [(end, candidate[end:start]) for (_, end), (start, _) in zip(cuts, cuts[1:])]
    mixed = lambda part: any(c.isdigit() for c in part) or part not in (part.lower(), part.upper())
    return [(at, part) for at, part in parts if mixed(part) and not WORDS.fullmatch(part)]


def entropy_spans(text: str, window: int, least_bits: float) -> list[tuple[int, int]]:
    """Joined ranges of ``text`` covered by windows of at least ``least_bits`` of Shannon entropy.

    The entropy is log2(window) - sum(c * log2(c)) / window over the counts c of
    its characters; moving the window changes two counts.
    """
    weigh = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    most = (math.log2(window) - least_bits) * window + 1e-9
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for end, char in enumerate(text, 1):
        count = counts.get(char, 0)
        counts[char] = count + 1
        total += weigh[min(count + 1, window)] - weigh[count]
        start = end - window
        if start > 0:
            gone = text[start - 1]
            counts[gone] -= 1
            total += weigh[counts[gone]] - weigh[min(counts[gone] + 1, window)]
        if start >= 0 and total <= most:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start and then in the order the kinds are listed."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(KNOWN_FORMS):
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), order, match.end(), kind))
    for order, kind in enumerate(CLASSES, len(KNOWN_FORMS)):
        for match in kind.pattern.finditer(text):
            for at, part in suspect_parts(match[0]):
                for start, end in entropy_spans(part, kind.window, kind.least_bits):
                    found.append((match.start() + at + start, order, match.start() + at + end, kind.kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def secret_spans(text: Column) -> Column:
    """The secrets of a text column as an array of (start, end, kind) (NULL: as empty)."""

    @F.arrow_udf("array<struct<start:int,end:int,kind:string>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}))
        rows = (find_secrets(text.as_py() or "") for text in texts)
        return pa.array(([dict(zip(("start", "end", "kind"), span)) for span in row] for row in rows), kind)

    return scan(text)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and its ``secrets``."""
    return docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col)).alias("secrets"))


def joined_spans(secrets: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def known_forms(secrets: Column) -> Column:
    """Only the spans of the known forms."""
    return F.filter(secrets, lambda s: s["kind"].isin([kind for kind, *_ in KNOWN_FORMS]))
