"""Token counts of documents, mostly without running the tokenizer's merges.

A vocabulary holds many whole words. Those proven to stay one token when
encoded alone are counted by a lookup; only the remaining words go through the
merges, once per distinct word and worker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.llm.tokenizer import WordTokenizer, read_spec, whole_tokens
from boardlens.llm.words import text_slices

_TOKENIZERS: dict[int, WordTokenizer] = {}


def worker_tokenizer(spec: str, whole: dict[str, int]) -> WordTokenizer:
    """The tokenizer of this worker, kept between batches and tasks."""
    key = hash(spec)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(spec, whole)
    return _TOKENIZERS[key]


def token_count(text: Column, tokenizer_file: str | None = None) -> Column:
    """Number of tokens of a text column, equal to the tokenizers library's (NULL: as empty, 0)."""
    spec = read_spec(tokenizer_file)
    whole = whole_tokens(spec)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        tokenizer = worker_tokenizer(spec, whole)
        parts = [tokenizer.count(part) for part in text_slices(texts, 1 << 22)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())

    return count(text)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_tokens and whether n_tokens exceeds ``max_tokens``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text, tokenizer_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
