"""Listing documents as blocks: segmentation, per-line extraction and assembly.

Input rows are ``(doc_id, line_no, line)`` (plus optional columns such as
``fetched_at``); ``line_no`` orders the lines of a document and need not be
dense. A separator line closes the current block, so the block number of a line
is the count of separators before it in its document.

Scale design. One listing file may hold a large share of all lines, so a
document is never processed by a single task. Lines are bucketed into chunks of
``chunk_lines`` consecutive line numbers and shuffled once on ``(doc_id,
chunk)``; that shuffle also removes repeated copies of a line. The number of its
partitions follows the number of lines, so the memory of a task does not grow
with the input. Each chunk counts its own separators with a window, a small
per-chunk table turns the counts into offsets, and block = offset + separators
earlier in the chunk. Assembly folds each block inside the same sorted partitions
with a running ``last(..., ignorenulls)`` window (no second sort of the lines) and
stores one row per block end; only those rows cross the second shuffle, grouped by
``(doc_id, block)``, which also joins the pieces of blocks spanning chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions.rules import (
    LISTING_RULES, SEPARATOR, LineRule, field_values, key_column, match_column, rule_fields,
)
from boardlens.functions.text import drop_trailing_cr
from boardlens.session import ensure_checkpoint_dir, stored

DEFAULT_CHUNK_LINES = 1 << 16
#: Rows that a task sorts and folds at a time, about.
ROWS_PER_TASK = 1 << 18


def dealt(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` (``count`` of them) partitioned by ``keys``, about ROWS_PER_TASK to a partition at most.

    Spark merges partitions until there is about one for each core, which is too few for a
    large input, so their number is then fixed.
    """
    parts = -(-count // ROWS_PER_TASK)
    if parts <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(parts, *keys)


def _prepared(lines: DataFrame, chunk_lines: int) -> DataFrame:
    extra = [c for c in lines.columns if c not in ("doc_id", "line_no", "line")]
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long")
    return lines.select(
        "doc_id", F.col("line_no").cast("long").alias("line_no"), drop_trailing_cr(F.col("line")).alias("line"),
        *extra,
    ).withColumn("chunk", chunk)


def clean_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per (doc_id, line_no), one trailing CR dropped, with ``chunk``.

    Rows sharing (doc_id, line_no) are exact copies, so deduplication is a
    keys-only hash aggregate over all columns. The result is hash-partitioned
    on (doc_id, chunk); the deduplication and the later window both reuse
    that partitioning, so the lines cross the network once.
    """
    return dealt(_prepared(lines, chunk_lines), lines.count(), "doc_id", "chunk").distinct()


def _placed_lines(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Cleaned lines that have a document and a number; the others belong to no block."""
    return clean_lines(lines, chunk_lines).where(F.col("doc_id").isNotNull() & F.col("chunk").isNotNull())


def _local_blocks(cleaned: DataFrame, separator: str) -> DataFrame:
    """Cleaned lines with ``is_separator`` and ``local_block``: separators earlier in the chunk."""
    in_chunk = Window.partitionBy("doc_id", "chunk").orderBy("line_no")
    earlier = F.sum(F.col("is_separator").cast("long")).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1))
    flagged = cleaned.withColumn("is_separator", F.col("line") == F.lit(separator))
    return flagged.withColumn("local_block", F.coalesce(earlier, F.lit(0).cast("long")))


def _chunk_offsets(cleaned: DataFrame, separator: str) -> DataFrame:
    """(doc_id, chunk, offset): separators of the document in earlier chunks.

    Counted from all columns of the cleaned lines, unfiltered, so that Spark
    takes them from the shuffle that the blocks are built from: the input is
    scanned and sent once.
    """
    per_chunk = cleaned.groupBy("doc_id", "chunk").agg(F.count_if(F.col("line") == F.lit(separator)).alias("chunk_seps"))
    earlier = Window.partitionBy("doc_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(
        "doc_id", "chunk", F.coalesce(F.sum("chunk_seps").over(earlier), F.lit(0).cast("long")).alias("offset")
    )


def segment(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, separator: str = SEPARATOR) -> DataFrame:
    """Cleaned lines with ``is_separator`` and ``block``.

    block = number of separator lines of the same document with a smaller
    line_no; a separator belongs to the block it closes.
    """
    cleaned = _placed_lines(lines, chunk_lines)
    return (
        _local_blocks(cleaned, separator)
        .join(_chunk_offsets(cleaned, separator), ["doc_id", "chunk"], "inner")
        .withColumn("block", (F.col("offset") + F.col("local_block")).cast("long"))
        .drop("offset", "local_block")
    )


def _with_keys(lines: DataFrame, rules: tuple[LineRule, ...]) -> DataFrame:
    """Key-group captures of the rules that have one, and match flags of the others."""
    line = F.col("line")
    keyed = {key_column(r): r.key_text(line) for r in rules if r.key_group is not None}
    plain = {match_column(r): r.matches(line) for r in rules if r.key_group is None}
    return lines.withColumns({**keyed, **plain})


def _flags(rules: tuple[LineRule, ...]) -> dict[str, F.Column]:
    return {
        r.name: (F.col(key_column(r)) != "") if r.key_group is not None else F.col(match_column(r)) for r in rules
    }


def add_rule_matches(lines: DataFrame, rules: tuple[LineRule, ...] = LISTING_RULES) -> DataFrame:
    """One boolean column per rule: whether the rule matches the whole line."""
    keyed = _with_keys(lines, rules)
    flags = {match_column(r): flag for r, flag in zip(rules, _flags(rules).values())}
    return keyed.withColumns(flags).drop(*[key_column(r) for r in rules if r.key_group is not None])


def extract_fields(lines: DataFrame, rules: tuple[LineRule, ...] = LISTING_RULES) -> DataFrame:
    """The fields each line sets on its own (NULL where no rule sets them).

    A first projection runs each rule's expression once per line (its key
    group, or a match test); the second derives flags and fields from those
    columns and extracts the remaining groups only from matching lines.
    """
    keyed = _with_keys(lines, rules)
    keys = {r.name: F.col(key_column(r)) for r in rules if r.key_group is not None}
    values = field_values(F.col("line"), rules, _flags(rules), keys)
    helper = [key_column(r) for r in rules if r.key_group is not None] + [match_column(r) for r in rules if r.key_group is None]
    return keyed.withColumns(values).drop(*helper)


def _block_ends(fields: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """One row per block end inside each chunk, with the block's fields folded so far.

    Runs in the (doc_id, chunk) partitions already sorted by line_no: a running
    ``last(..., ignorenulls)`` per field, tagged with the local block that set
    it, gives the block's latest value at every line. Rows are kept at each
    separator (a closed block) and at the chunk's last line (a block that may
    continue in the next chunk). Nothing is shuffled or re-sorted here.
    """
    in_chunk = Window.partitionBy("doc_id", "chunk").orderBy("line_no")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = {
        f"_t_{f}": F.last(
            F.when(F.col(f).isNotNull(), F.struct(F.col("local_block").alias("b"), F.col(f).alias("v"))), ignorenulls=True
        ).over(running)
        for f in names
    }
    folded = fields.withColumns(
        {"_pos": F.row_number().over(in_chunk), "_next": F.lead("line_no").over(in_chunk), **tagged}
    )
    chunk_end = F.col("_next").isNull()
    values = {f: F.when(F.col(f"_t_{f}.b") == F.col("local_block"), F.col(f"_t_{f}.v")) for f in names}
    extra = ["fetched_at"] if "fetched_at" in fields.columns else []
    return folded.where(F.col("is_separator") | chunk_end).select(
        "doc_id", "chunk", "local_block", "line_no", *extra,
        F.col("is_separator").alias("closed"),
        F.when(chunk_end, F.col("_pos")).otherwise(F.lit(0)).cast("long").alias("chunk_lines"),
        *[values[f].alias(f) for f in names],
    )


def _later_chunks(ends: DataFrame) -> DataFrame:
    """(doc_id, chunk, offset) of the chunks with separators in earlier chunks: few, as most documents have one chunk."""
    ensure_checkpoint_dir(ends.sparkSession)
    separators = F.col("local_block") + F.coalesce(F.col("closed").cast("long"), F.lit(0))
    earlier = Window.partitionBy("doc_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.where("chunk_lines > 0").select("doc_id", "chunk", F.sum(separators).over(earlier).alias("offset"))
    return offsets.where("offset > 0").checkpoint()


def block_summaries(
    lines: DataFrame,
    rules: tuple[LineRule, ...] = LISTING_RULES,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    separator: str = SEPARATOR,
) -> DataFrame:
    """One row per (doc_id, block): folded fields, ``closed``, and line counts.

    A field takes the value from the block's last line that set it (empty
    strings included); a block is ``closed`` when it holds its separator.
    ``chunk_lines`` (the lines of a chunk, on the row ending it) sums to the
    document's line count, and ``fetched_at`` is kept when present.

    Lines are folded inside their sorted (doc_id, chunk) partitions, leaving
    one row per block end. Those rows (about one per block, not per line) are
    stored, so the lines are read, sent and matched once, and then grouped by
    (doc_id, block), which also joins the pieces of a block that spans chunks.
    """
    names = rule_fields(rules)
    cleaned = _placed_lines(lines, chunk_lines)
    ends = stored(_block_ends(extract_fields(_local_blocks(cleaned, separator), rules), names), "block-ends")
    block = F.coalesce("offset", F.lit(0).cast("long")) + F.col("local_block")
    numbered = ends.join(F.broadcast(_later_chunks(ends)), ["doc_id", "chunk"], "left").withColumn("block", block.cast("long"))
    extra = ["fetched_at"] if "fetched_at" in lines.columns else []
    return dealt(numbered, ends.count(), "doc_id", "block").groupBy("doc_id", "block").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("line_no"))).alias(f) for f in names],
        F.max("closed").alias("closed"),
        F.sum("chunk_lines").alias("chunk_lines"),
        *[F.max(c).alias(c) for c in extra],
    )


def is_record(keep_unterminated: bool = False, required: str = "phone"):
    """Blocks that become records: ``required`` set and non-empty, and closed unless asked."""
    keep = F.col(required).isNotNull() & (F.col(required) != "")
    return keep if keep_unterminated else keep & F.col("closed")


def document_stats(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per document: distinct lines, separators, records, unclosed end, fetch time.

    Computed from the block summaries in the same pass as the parse: every
    closed block holds exactly one separator, and the document's last block is
    unclosed exactly when its last line is not a separator.
    """
    summaries = block_summaries(lines.select("doc_id", "line_no", "line", "fetched_at"), chunk_lines=chunk_lines)
    return summaries.groupBy("doc_id").agg(
        F.sum("chunk_lines").alias("lines"),
        F.count(F.when(F.col("closed"), 1)).alias("separators"),
        F.count(F.when(is_record(), 1)).alias("records"),
        (~F.max_by(F.col("closed"), F.col("block"))).alias("unclosed"),
        F.max("fetched_at").alias("fetched_at"),
    )


def parse_records(
    lines: DataFrame,
    rules: tuple[LineRule, ...] = LISTING_RULES,
    keep_unterminated: bool = False,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
) -> DataFrame:
    """Listing lines to board records keyed by (doc_id, block), with ``closed``."""
    summaries = block_summaries(lines.select("doc_id", "line_no", "line"), rules, chunk_lines)
    return summaries.where(is_record(keep_unterminated)).drop("chunk_lines")


RECORD_COLUMNS = ("doc_id", "block", "phone", "name", "city", "state", "start", "end", "software", "sysop")


def listing_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Closed blocks with a phone, in the listing record column order."""
    return parse_records(lines, chunk_lines=chunk_lines).select(*RECORD_COLUMNS)


def dated_records(lines: DataFrame) -> DataFrame:
    """Closed blocks with a phone, with the ``fetched_at`` of their document."""
    return block_summaries(lines).where(is_record()).select(*RECORD_COLUMNS, "fetched_at")


def rule_match_counts(lines: DataFrame, rules: tuple[LineRule, ...] = LISTING_RULES, separator: str = SEPARATOR) -> DataFrame:
    """Lines each rule matches (the separator rule first), one row per rule."""
    cleaned = clean_lines(lines.select("doc_id", "line_no", "line"))
    matched = add_rule_matches(cleaned, rules).withColumn("_m_separator", F.col("line") == F.lit(separator))
    names = ["separator"] + [r.name for r in rules]
    counts = matched.agg(*[F.count(F.when(F.col(f"_m_{n}"), 1)).alias(n) for n in names])
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.select(F.expr(f"stack({len(names)}, {stack}) AS (rule, lines)"))
