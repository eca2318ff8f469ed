"""Token ids of documents in compact binary files, and back.

A file is a sequence of blocks. Every block can be read on its own and holds

- a header of six 4-byte numbers: a marker, and the counts of documents,
  tokens, distinct ids, data bytes and bytes of document ids;
- the document ids as an Arrow array, and the number of tokens of each document;
- the block's distinct token ids, the most frequent first;
- control bytes: for four tokens each, the length of their codes;
- data bytes: for each token its rank in the list above, in 1 to 4 bytes.

Frequent tokens thus take one byte. The control bytes are apart from the data,
so a block is decoded by table lookups over whole arrays.

Documents are dealt to the files by ranges of their ids. Tasks write under
names of their own, and only files named in the returned table count: a task
that runs twice, or dies halfway, does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.fs import shared_uri, task_file
from boardlens.llm.token_counts import worker_tokenizer
from boardlens.llm.tokenizer import read_spec, whole_tokens
from boardlens.llm.words import text_slices
from boardlens.session import stored, work_path

MARKER = 0x31534449
DOC_IDS = pa.schema({"doc_id": pa.int64()})
#: Text encoded at a time, which makes one block.
BLOCK_BYTES = 1 << 22
#: Code lengths of the four tokens of every control byte, and the bits a code of each length has.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.int64) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_block(doc_ids: pa.Array, doc_tokens: np.ndarray, ids: np.ndarray) -> bytes:
    """One block from the documents' ids and token counts and all their token ids."""
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    distinct = distinct[np.argsort(-counts[distinct], kind="stable")]
    rank = np.zeros(len(counts), "<u4")
    rank[distinct] = np.arange(len(distinct))
    ranks = rank[ids]
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.concatenate((lengths - 1, np.zeros(-len(ranks) % 4, np.uint8))).reshape(-1, 4)
    control = (fours << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    names = pa.record_batch({"doc_id": doc_ids}).serialize().to_pybytes()
    header = np.array([MARKER, len(doc_ids), len(ids), len(distinct), len(data), len(names)], "<u4")
    parts = (doc_tokens.astype("<u4"), distinct.astype("<u4"), control, data)
    return b"".join([header.tobytes(), names, *(part.tobytes() for part in parts)])


def read_blocks(file) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The blocks of a file as (document ids, tokens per document, token ids)."""
    while head := file.read(24):
        marker, n_docs, n_ids, n_distinct, n_data, n_names = np.frombuffer(head, "<u4").tolist()
        if marker != MARKER:
            raise ValueError("not a token file, or a damaged one")
        doc_ids = pa.ipc.read_record_batch(pa.py_buffer(file.read(n_names)), DOC_IDS).column(0)
        doc_tokens = np.frombuffer(file.read(4 * n_docs), "<u4").astype(np.int64)
        distinct = np.frombuffer(file.read(4 * n_distinct), "<u4")
        lengths = LENGTHS[np.frombuffer(file.read((n_ids + 3) // 4), np.uint8)].ravel()[:n_ids]
        data = np.frombuffer(file.read(n_data) + b"\0\0\0", np.uint8).astype(np.uint32)
        first = np.cumsum(lengths) - lengths
        ranks = data[first] | data[first + 1] << 8 | data[first + 2] << 16 | data[first + 3] << 24 if n_ids else first
        yield doc_ids, doc_tokens, distinct[ranks & MASKS[lengths]] if n_ids else distinct


def write_token_files(
    docs: DataFrame,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and write them in ascending order of ids.

    Returns one row per file: file_no (their order), path, n_docs, n_tokens. NULL
    texts are empty documents, documents without id come first, and documents
    with the same id stay together, ordered by text.
    """
    spark = docs.sparkSession
    folder = shared_uri(spark, out_dir or work_path(spark, "token-files"))
    spec = read_spec(tokenizer_file)
    whole = whole_tokens(spec)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(spec, whole)
        path = f"{folder}/{uuid.uuid4().hex}.ids"
        n_docs = n_tokens = 0
        with task_file(path, "wb") as file:
            for batch in batches:
                at = 0
                for texts in text_slices(batch.column(1), BLOCK_BYTES):
                    ids, starts = tokenizer.encode(texts)
                    doc_ids = batch.column(0).slice(at, len(texts))
                    file.write(pack_block(doc_ids, np.diff(starts) + 1, np.insert(ids, starts[1:], end_id)))
                    at, n_docs, n_tokens = at + len(texts), n_docs + len(texts), n_tokens + len(ids) + len(texts)
        file_no = TaskContext.get().partitionId()
        yield pa.record_batch({"file_no": [file_no], "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ranged = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files = ranged.mapInArrow(write, "file_no long, path string, n_docs long, n_tokens long")
    return stored(files, "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of written token files: doc_id, start, ids.

    ``start`` counts the tokens of all documents before it; ``ids`` are unsigned
    little-endian 4-byte numbers, the end id included.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                with task_file(path, "rb") as file:
                    for doc_ids, doc_tokens, ids in read_blocks(file):
                        ends = np.cumsum(doc_tokens)
                        offsets = pa.py_buffer(np.concatenate(([0], 4 * ends)).astype(np.int32).tobytes())
                        values = pa.py_buffer(ids.astype("<u4").tobytes())
                        texts = pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, offsets, values])
                        yield pa.record_batch({"doc_id": doc_ids, "start": start + ends - doc_tokens, "ids": texts})
                        start += int(ends[-1]) if len(ends) else 0

    # One row per file: a running total over them is small, whatever the corpus.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return starts.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, ids binary")
