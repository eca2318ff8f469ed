"""Listing files as documents or as numbered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.fs import qualified_path
from boardlens.session import stored

# A line ends at CRLF, LF or CR.
LINE_END = r"\r\n|\n|\r"


def _relative_path(path: Column, base: str) -> Column:
    """A file's path below ``base``, from the URL-encoded URI that Spark gives (a literal '+' stays '+')."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    local = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(local, len(base) + 2, 1 << 30)


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all files below ``root`` (any depth): doc_id = relative path, line_no, line.

    A file larger than ``spark.sql.files.maxPartitionBytes`` is read by several tasks.
    ``line_no`` increases along the file but skips numbers: it counts on from the byte
    at which a task's part of the file starts, which no part before it can reach. A line
    ends at CRLF, LF or CR; text is read as UTF-8.
    """
    parts = spark.read.text(root, recursiveFileLookup=True).select(
        _relative_path(F.col("_metadata.file_path"), qualified_path(spark, root)).alias("doc_id"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    parts = stored(parts, "file-lines")
    first = parts.groupBy("doc_id", "part").agg(F.min("row").alias("first_row"))
    # The first part may have a line more than it has bytes, the others start behind a line end.
    line_no = F.col("part") + (F.col("part") > 0).cast("long") + F.col("row") - F.col("first_row")
    return parts.join(first, ["doc_id", "part"]).select("doc_id", line_no.alias("line_no"), "line")


def scan_text_docs(spark: SparkSession, root: str, encoding: str | None = None) -> DataFrame:
    """One row per file below ``root`` (any depth): doc_id = relative path, text = content.

    Each file is read whole, so a document is one row; parallelism is per file.
    Files whose names start with '_' or '.' are skipped, as by every Spark file
    source. Text is read as UTF-8 unless ``encoding`` names another charset
    (old listings are often Latin-1 or a DOS code page); then the bytes are
    read with the binary file source and decoded.
    """
    base = qualified_path(spark, root)
    if encoding is None:
        docs = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
        path, text = F.col("_metadata.file_path"), F.col("value")
    else:
        docs = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        path, text = F.col("path"), F.decode(F.col("content"), encoding)
    return docs.select(_relative_path(path, base).alias("doc_id"), text.alias("text"))


def split_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Split documents into lines numbered from 1, at CRLF, LF or CR.

    Every piece between terminators is a line, empty ones included.
    """
    return docs.select(
        "doc_id",
        F.posexplode(F.split(F.col(text_col), LINE_END, -1)).alias("pos", "line"),
    ).select("doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
