"""Quality rules for texts: word and line statistics, and compression bands.

How far a text compresses tells prose from junk: text that repeats itself
compresses too well, random or encoded data hardly at all. Ratios depend on the
length of what is compressed, so the limits do too. The whole document is
measured, and every fixed-size chunk of it, so that a long junk passage is found
inside a long document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.llm.words import coded_words, text_slices

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 8192
#: From this many bytes on: least and greatest ratio of plain to compressed size. Shorter pieces tell too little.
BANDS = ((128, 1.0, 3.0), (256, 1.1, 3.5), (1024, 1.4, 5.0), (4096, 1.5, 7.0), (32768, 1.5, 10.0))
#: Share of a document's chunks outside their band from which the document is rejected.
MAX_BAD_CHUNKS = 0.5

FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "ratio": pa.float64(),
    "bad_chunks": pa.float64(),
}


def repeated_words(starts: np.ndarray, codes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Per text, the words inside windows of ``window`` words that the text holds twice or more."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at = np.flatnonzero(np.arange(len(codes)) + window <= starts[1:][text])
    if not len(at):
        return np.zeros(len(starts) - 1, np.int64)
    # Windows with different sums differ; those with equal sums are compared word by word.
    factors = np.random.default_rng(0).integers(1, 2**63, window + 1, np.uint64) | np.uint64(1)
    sums = text[at].astype(np.uint64) * factors[window]
    for k in range(window):
        sums += (codes[at + k].astype(np.uint64) + np.uint64(1)) * factors[k]
    order = np.argsort(sums)
    same = sums[order][1:] == sums[order][:-1]
    at = at[order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]]
    rows = np.column_stack([text[at], *(codes[at + k] for k in range(window))])
    _, group, count = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
    at = at[count[group.ravel()] > 1]
    inside = np.zeros(len(codes) + 1, np.int64)
    np.add.at(inside, at, 1)
    np.add.at(inside, at + window, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(inside[:-1]) > 0)))
    return covered[starts[1:]] - covered[starts[:-1]]


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def in_band(size: int, ratio: float) -> bool:
    """Whether a piece of ``size`` bytes compresses as far as prose of that length does."""
    band = next((b for b in reversed(BANDS) if size >= b[0]), None)
    return band is None or band[1] <= ratio <= band[2]


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Compression ratio of a whole text (1.0 if empty), and the share of its chunks outside their band."""
    if not text:
        return 1.0, 0.0
    size = lambda piece: len(piece) / len(compressor.compress(piece))
    chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    whole = size(text)
    if len(chunks) == 1:
        return whole, float(not in_band(len(text), whole))
    return whole, sum(not in_band(len(chunk), size(chunk)) for chunk in chunks) / len(chunks)


def _measure(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    starts, codes, distinct = coded_words(texts)
    chars = np.concatenate(([0], np.cumsum(pc.utf8_length(distinct).to_numpy(zero_copy_only=False)[codes])))
    compressor = zstandard.ZstdCompressor(level=3)
    raw = [text.as_buffer().to_pybytes() for text in texts.cast(pa.binary())]
    ratios = [compression(text, compressor) for text in raw]
    columns = (
        np.diff(starts),
        chars[starts[1:]] - chars[starts[:-1]],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw],
        [repeated_lines(text) for text in raw],
        repeated_words(starts, codes),
        [whole for whole, _ in ratios],
        [bad for _, bad in ratios],
    )
    arrays = [pa.array(column, kind) for column, kind in zip(columns, FIELDS.values())]
    return pa.StructArray.from_arrays(arrays, names=list(FIELDS))


def text_statistics(text: Column) -> Column:
    """A struct of word, line, repetition and compression figures of a text (NULL: as empty).

    Words are runs of characters other than ASCII white space.
    """

    @F.arrow_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " ratio double, bad_chunks double"
    )
    def measure(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_measure(part) for part in text_slices(texts)] or [_measure(texts)])

    return measure(text)


def passes_base(stats: Column) -> Column:
    """At least 20 words, and at most 30 % of them in repeated windows."""
    return (stats["n_words"] >= 20) & (100 * stats["n_repeat_words"] <= 30 * stats["n_words"])


def passes_bands(stats: Column, size: Column) -> Column:
    """Whether the whole text lies in the band of its length and few enough of its chunks leave theirs."""
    whole = F.lit(True)
    for least, low, high in BANDS:
        whole = F.when(size >= least, stats["ratio"].between(low, high)).otherwise(whole)
    return whole & (stats["bad_chunks"] < MAX_BAD_CHUNKS)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the statistics, base_failed and the verdict ``kept``."""
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit("")))
    measured = docs.select(
        F.col(id_col).alias("doc_id"), size.alias("n_bytes"), text_statistics(F.col(text_col)).alias("stats")
    )
    stats = F.col("stats")
    return measured.select(
        "doc_id",
        "stats.*",
        (~passes_base(stats)).alias("base_failed"),
        (passes_base(stats) & passes_bands(stats, F.col("n_bytes"))).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, all their columns unchanged."""
    stats, size = text_statistics(F.col(text_col)), F.octet_length(F.coalesce(F.col(text_col), F.lit("")))
    return docs.where(passes_base(stats) & passes_bands(stats, size))
