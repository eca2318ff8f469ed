"""Delete repeated runs of lines: of every run, all copies but the first.

Documents are sequences of line ids. Prefix doubling puts the suffixes of all
sequences in order: once they are ranked by their first n lines, the pair of a
suffix's rank and the rank n lines on orders them by 2n lines. Each round is a
distributed sort of the distinct pairs, whose places in that order are the next
ranks. Suffixes of equal rank are an interval of the suffix array whose longest
common prefix has at least that many lines, so its members are copies of one run;
the earliest is kept. A single repeated line counts as a run if it is long.

A suffix that shares its rank with no other has no copies, nor has any longer
prefix of it, so it leaves the array. Doubling ends when none is left, after as
many rounds as the longest repeated run has binary digits. A line that makes up
a third of the corpus is counted before it is shuffled, and sorted as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.session import stored

#: Identifies a document: repeated rows (equal id and text) are the same document.
DOCUMENT = ("doc_id", "text_hash")
WORDLESS = r"^[ \t\x0B\f\r]*$"
#: A line of so many words is a passage of its own.
LONG_LINE_WORDS = 50


def text_hash(text: Column) -> Column:
    return F.xxhash64(text)


def has_words(line: Column, least: int) -> Column:
    """Whether a line has at least ``least`` words; it is read only up to there."""
    return line.rlike(rf"^\s*+(?:\S++\s++){{{least - 1}}}\S")


def line_ids(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", long_line_words: int = LONG_LINE_WORDS
) -> DataFrame:
    """One row per line with a word: doc_id, text_hash, place (among these lines), line_no (among all), line_id, is_long."""
    numbered = F.transform(F.split(text_col, "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    worded = F.filter(numbered, lambda x: ~x["line"].rlike(WORDLESS))
    lines = docs.select(
        F.col(id_col).alias("doc_id"), text_hash(F.col(text_col)).alias("text_hash"), F.posexplode(worded).alias("place", "x")
    )
    return lines.select(
        *DOCUMENT,
        "place",
        F.col("x.line_no").alias("line_no"),
        F.unhex(F.md5("x.line")).alias("line_id"),
        has_words(F.col("x.line"), long_line_words).alias("is_long"),
    )


def ranked(suffixes: DataFrame, *prefix: str) -> DataFrame:
    """The suffixes whose ``prefix`` several places have, with their ``rank`` in its order and the ``first`` of these places.

    Ranks rise with the prefix and are equal where it is; they may leave gaps.
    """
    place = F.struct(*DOCUMENT, "place")
    classes = suffixes.groupBy(*prefix).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Ids rise along the sorted partitions, so they are the global order without a task that sees all rows.
    order = classes.where("first <> last").drop("last").orderBy(*prefix).withColumn("new_rank", F.monotonically_increasing_id())
    return suffixes.join(order, list(prefix)).drop(*prefix).withColumnRenamed("new_rank", "rank")


def with_rank_ahead(suffixes: DataFrame, width: int) -> DataFrame:
    """Every suffix with its own rank and ``ahead``, that of the suffix ``width`` places on; the others end here.

    A document's rows are in order and all places between two rows of a run are
    rows too, so the row ``width`` rows on is the one wanted or there is none.
    """
    along = Window.partitionBy(*DOCUMENT).orderBy("place")
    ahead = F.lead(F.struct("place", "rank"), width).over(along)
    longer = suffixes.select(*DOCUMENT, "place", "rank", ahead.alias("next"))
    return longer.where(F.col("next.place") == F.col("place") + width).select(*DOCUMENT, "place", "rank", F.col("next.rank").alias("ahead"))


def repeated_runs(lines: DataFrame, min_lines: int = 2) -> DataFrame:
    """For every place from which ``min_lines`` lines or a long line repeat an earlier run: the run's length and source.

    Columns: doc_id, text_hash, place, n_lines, first (the earliest copy's doc_id,
    text_hash and place). ``n_lines`` is the longest doubled width that repeats;
    the runs of neighbouring places overlap and together cover each repeated run
    exactly. ``min_lines`` is a power of two.
    """
    if min_lines < 1 or min_lines & (min_lines - 1):
        raise ValueError("min_lines must be a power of two")
    suffixes = stored(ranked(lines.dropDuplicates([*DOCUMENT, "place"]), "line_id"), "suffixes")
    found, width = None, 1
    while not suffixes.isEmpty():
        if width >= min_lines or width == 1:
            later = suffixes.where(F.col("first") != F.struct(*DOCUMENT, "place"))
            if width < min_lines:
                later = later.where("is_long")
            later = later.select(*DOCUMENT, "place", F.lit(width).alias("n_lines"), "first")
            found = later if found is None else found.union(later)
        suffixes = stored(ranked(with_rank_ahead(suffixes, width), "rank", "ahead"), "suffixes")
        width *= 2
    if found is None:
        return suffixes.select(*DOCUMENT, "place", F.lit(width).alias("n_lines"), "first")
    longest = F.max_by(F.struct("n_lines", "first"), "n_lines")
    return found.groupBy(*DOCUMENT, "place").agg(longest.alias("run")).select(*DOCUMENT, "place", "run.*")


def drop_repeated_runs(
    docs: DataFrame,
    min_lines: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    long_line_words: int = LONG_LINE_WORDS,
) -> DataFrame:
    """``docs`` without the later copies of repeated runs of at least ``min_lines`` lines or ``long_line_words`` in one line.

    The earliest copy is that of the smallest doc_id. Lines without a word neither
    make nor break a run; they go when the run goes on behind them. Returns all
    columns, the text changed, in ``row``, and ``removed``: the deleted runs
    as (from_line, to_line, source_id), counted from 0. NULL texts and unrepeated
    documents stay as they are; repeated rows are treated alike.
    """
    lines = stored(line_ids(docs, id_col, text_col, long_line_words), "lines")
    runs = repeated_runs(lines.drop("line_no"), min_lines)
    # Overlapping and adjoining runs of a document are one deleted range.
    along = Window.partitionBy(*DOCUMENT).orderBy("place")
    reached = F.max(F.col("place") + F.col("n_lines")).over(along.rowsBetween(Window.unboundedPreceding, -1))
    marked = runs.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("place")).cast("int"))
    marked = marked.withColumn("range", F.sum("new").over(along))
    ranges = marked.groupBy(*DOCUMENT, "range").agg(
        F.min("place").alias("start"),
        (F.max(F.col("place") + F.col("n_lines")) - 1).alias("end"),
        F.min_by("first.doc_id", "place").alias("source_id"),
    )
    ends = F.explode(F.array(F.struct(F.col("start").alias("place")), F.struct(F.col("end").alias("place")))).alias("at")
    numbers = lines.select(*DOCUMENT, "place", "line_no").dropDuplicates([*DOCUMENT, "place"])
    ranges = (
        ranges.select(*DOCUMENT, "range", "source_id", ends).select(*DOCUMENT, "range", "source_id", "at.place")
        .join(numbers, [*DOCUMENT, "place"]).groupBy(*DOCUMENT, "range")
        .agg(F.min("line_no").alias("from_line"), F.max("line_no").alias("to_line"), F.first("source_id").alias("source_id"))
        .groupBy(*DOCUMENT)
        .agg(F.sort_array(F.collect_list(F.struct("from_line", "to_line", "source_id"))).alias("removed"))
    )
    keyed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.col(id_col).alias("doc_id"),
        text_hash(F.col(text_col)).alias("text_hash"),
    )
    removed = F.coalesce("removed", F.array().cast(ranges.schema["removed"].dataType)).alias("removed")
    joined = keyed.join(ranges, list(DOCUMENT), "left").select("row", removed)
    # The stretches of lines before, between and behind the deleted ranges; the array of one binds the split text once.
    start = lambda k: F.when(k == 0, 0).otherwise(F.get("removed", k - 1)["to_line"] + 1)
    end = lambda k, lines: F.coalesce(F.get("removed", k)["from_line"], F.size(lines))
    stretches = lambda lines: F.transform(
        F.sequence(F.lit(0), F.size("removed")), lambda k: F.slice(lines, start(k) + 1, end(k, lines) - start(k))
    )
    kept = F.transform(F.array(F.split(F.col("row")[text_col], "\n")), lambda lines: F.flatten(stretches(lines)))[0]
    text = F.when(F.size("removed") == 0, F.col("row")[text_col]).otherwise(F.array_join(kept, "\n"))
    return joined.select(F.col("row").withField(text_col, text).alias("row"), "removed")
