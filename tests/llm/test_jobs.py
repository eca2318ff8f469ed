"""Every column of the corpus jobs against plain Python versions, over tables with odd rows."""

import base64
import hashlib
import os
import re
import zlib

import duckdb
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from boardlens.llm import jobs
from tests.conftest import tables_dir

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(name, columns):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{tables_dir('odd')}/{name}.parquet')").fetchall()


def same_rows(df, columns, want):
    got = sorted((tuple(row[c] for c in columns) for row in df.select(*columns).collect()), key=str)
    assert got == sorted(want, key=str)


def fingerprint(text):
    words = WORD.findall((text or "").translate(UPPER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    docs = [(i, fingerprint(text)) for i, text in table("documents", "doc_id, text")]
    prints = np.array(sorted({f for _, f in docs}), np.uint64)
    parent = {int(f): int(f) for f in prints}

    def root(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for f in prints:
        for other in prints[np.bitwise_count(prints ^ f) <= 3]:
            parent[root(int(f))] = root(int(other))
    smallest = {}
    for i, f in docs:
        smallest[root(f)] = min(i, smallest.get(root(f), i))
    want = [(i, f"{f:016x}", smallest[root(f)]) for i, f in docs]
    same_rows(jobs.near_duplicate_documents(spark, tables_dir("odd")), ["doc_id", "fingerprint", "component_id"], want)


def test_archived_pages(spark):
    pages = [(i, (html or "").encode()) for i, html in table("pages", "page_id, html")]
    first = {}
    for i, payload in sorted(pages):
        first.setdefault(payload, i)
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    want = [(i, len(p), digest(p), "response" if first[p] == i else "revisit", None if first[p] == i else first[p]) for i, p in pages]
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    same_rows(jobs.archived_pages(spark, tables_dir("odd")), columns, want)


def known_secrets(text):
    forms = [
        ("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        ("access", r"(AKIA[A-Z0-9]+)", 16),
        ("hex", r"([0-9a-f]+)", 32),
    ]
    return [(m.start(), order, kind, m.end()) for order, (kind, form, least) in enumerate(forms)
            for m in re.finditer(form, text or "") if len(m[1]) >= least]


def test_known_secrets(spark):
    want = []
    for i, text in table("documents", "doc_id, text"):
        spans = sorted(known_secrets(text))
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = [sum(span[2] == kind for span in spans) for kind in ("assign", "access", "hex")]
        want.append((i, *counts, hashlib.sha256(joined.encode()).hexdigest()))
    found = jobs.document_secrets(spark, tables_dir("odd"))
    same_rows(found, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], want)


@pytest.fixture(scope="module")
def token_ids():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = sorted(table("documents", "doc_id, text"), key=lambda row: row[0])
    encoded = library.encode_batch([text or "" for _, text in docs], add_special_tokens=False)
    return [(i, text or "", e.ids) for (i, text), e in zip(docs, encoded)]


def test_token_counts(spark, token_ids):
    want = [(i, len(text.encode()), len(ids), len(ids) > 2048) for i, text, ids in token_ids]
    same_rows(jobs.document_token_counts(spark, tables_dir("odd")), ["doc_id", "n_bytes", "n_tokens", "over_limit"], want)


def test_token_files(spark, token_ids):
    want, start = [], 0
    for i, _, ids in token_ids:
        want.append((i, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())))
        start += len(ids) + 1
    same_rows(jobs.tokenized_documents(spark, tables_dir("odd")), ["doc_id", "start", "n_tokens", "ids_crc32"], want)
