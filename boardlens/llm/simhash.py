"""Near-duplicate documents by SimHash and a self-join on binary tries.

Each document gets a 64-bit fingerprint: per bit, the majority over the hashes
of its word shingles. Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form one group.

The join never compares all pairs. Fingerprints that differ in k bits agree on
at least one of k + 1 blocks of bits, so every fingerprint is dealt once per
block to the bucket of the fingerprints sharing that block. Each bucket is a
binary trie over the remaining bits (a sorted array whose nodes are ranges):
pairs of nodes are followed downwards together, their differing bits are
added up, and a pair is dropped when it exceeds ``max_bits`` or when everything
below it is already known to be one group. A bucket leaves a task as at most
one link per fingerprint, and the links meet in distributed connected
components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.operators.components import components_of_edges
from boardlens.session import stored

HASH_SEED = 42
BITS = 64


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text shorter than a shingle counts as one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64, n)
    set_bits = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, n // 65536 + 1):
        set_bits += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer (NULL text: as empty, 0)."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py() or b"", shingle_words) for t in texts), pa.int64())

    return simhash(text.cast("binary"))


class TrieJoin:
    """Groups of sorted, distinct 64-bit values linked by small Hamming distances.

    The sorted array is the trie: a node at depth d is the range of values that
    share their first d bits, and its children split that range at the first
    value with the next bit set.
    """

    def __init__(self, values: np.ndarray, max_bits: int, block: int = 1 << 17):
        self.values, self.max_bits, self.block = values, max_bits, block
        self.group = np.arange(len(values))
        self._find_runs()

    def _find_runs(self) -> None:
        """Number the runs of equal groups, to tell whether a node is all one group."""
        self.run = np.concatenate(([0], np.cumsum(self.group[1:] != self.group[:-1]))) if len(self.group) else self.group

    def _settled(self, a, a_end, b, b_end) -> np.ndarray:
        one = (self.run[a] == self.run[a_end - 1]) & (self.run[b] == self.run[b_end - 1])
        return one & (self.group[a] == self.group[b])

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the groups of values a[i] and b[i]; a group's number is its smallest member."""
        group = self.group
        while len(a):
            x, y = group[a], group[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            group[np.maximum(x, y)] = np.minimum(x, y)
            while not np.array_equal(above := group[group], group):
                group = above
        self.group = group
        self._find_runs()

    def _middle(self, start, end, bit) -> np.ndarray:
        """Where the values of a node with the next bit set begin."""
        split = ((self.values[start] >> bit) | np.uint64(1)) << bit
        return np.clip(np.searchsorted(self.values, split), start, end)

    def run_from(self, start: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
        """Join each node [start, end) at ``depth`` with itself; the group of every value."""
        stack = [(depth, start, end, start, end, np.zeros(len(start), np.int64))]
        while stack:
            depth, *pairs = stack.pop()
            if len(pairs[0]) > self.block:
                stack.append((depth, *(x[self.block :] for x in pairs)))
                pairs = [x[: self.block] for x in pairs]
            open_ = ~self._settled(*pairs[:4])
            a, a_end, b, b_end, diff = (x[open_] for x in pairs)
            if not len(a):
                continue
            leaf = (a_end - a == 1) & (b_end - b == 1)
            if leaf.any():
                near = np.bitwise_count(self.values[a[leaf]] ^ self.values[b[leaf]]) <= self.max_bits
                self._link(a[leaf][near], b[leaf][near])
                a, a_end, b, b_end, diff = (x[~leaf] for x in (a, a_end, b, b_end, diff))
            if depth == BITS or not len(a):
                continue
            bit = np.uint64(BITS - 1 - depth)
            a_mid, b_mid = self._middle(a, a_end, bit), self._middle(b, b_end, bit)
            itself = a == b
            children = (
                (a, a_mid, b, b_mid, diff),
                (a_mid, a_end, b_mid, b_end, diff),
                (a, a_mid, b_mid, b_end, diff + 1),
                (a_mid, a_end, b, b_mid, np.where(itself, self.max_bits + 1, diff + 1)),
            )
            a, a_end, b, b_end, diff = (np.concatenate(x) for x in zip(*children))
            keep = (diff <= self.max_bits) & (a < a_end) & (b < b_end)
            # Nodes meeting themselves go first: once settled, they spare most of the pairs around them.
            order = np.argsort((a != b)[keep], kind="stable")
            stack.append((depth + 1, *(x[keep][order] for x in (a, a_end, b, b_end, diff))))
        return self.group


def _bucket_links(batches: Iterator[pa.RecordBatch], key_bits: int, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within buckets, from rows (shift, part, turned) sorted by bucket.

    ``turned`` is a fingerprint turned left by ``shift`` bits, so that the shared
    block is on top. Only the last bucket of a batch waits for the next batch.
    """

    def links(shift, part, turned):
        turned = turned.view(np.uint64)
        top = turned >> np.uint64(BITS - key_bits)
        for s in np.unique(shift):
            for p in np.unique(part[shift == s]):
                own = turned[(shift == s) & (part == p)]
                key = top[(shift == s) & (part == p)]
                first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
                last = np.append(first[1:], len(own))
                several = last - first > 1
                if not several.any():
                    continue
                group = TrieJoin(own, max_bits).run_from(first[several], last[several], key_bits)
                linked = np.flatnonzero(group != np.arange(len(own)))
                back = lambda v: ((v >> np.uint64(s)) | (v << np.uint64((BITS - s) % BITS))).view(np.int64)
                yield pa.record_batch({"a": back(own[linked]), "b": back(own[group[linked]])})

    rest = None
    for batch in batches:
        rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        if rest is not None:
            rows = [np.concatenate(x) for x in zip(rest, rows)]
        if not len(rows[0]):
            continue
        shift, part, turned = rows
        top = turned.view(np.uint64) >> np.uint64(BITS - key_bits)
        same = (shift == shift[-1]) & (part == part[-1]) & (top == top[-1])
        cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
        rest = [x[cut:] for x in rows]
        if cut:
            yield from links(*(x[:cut] for x in rows))
    if rest is not None:
        yield from links(*rest)


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 3, bucket_rows: int = 1 << 18) -> DataFrame:
    """Links (a, b) whose closure joins all ``fingerprint`` values within ``max_bits`` bits.

    A bucket of more than ``bucket_rows`` fingerprints is dealt in parts, and
    every two parts meet in a task of their own, so no task holds a whole hot
    bucket and no pair is missed.
    """
    width = BITS // (max_bits + 1)
    distinct = stored(fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct(), "fingerprints")
    shifts = F.explode(F.array(*[F.lit(i * width) for i in range(max_bits + 1)]))
    turned = F.expr(f"(fingerprint << shift) | shiftrightunsigned(fingerprint, {BITS} - shift)")
    turned = F.when(F.col("shift") == 0, F.col("fingerprint")).otherwise(turned)
    dealt = distinct.select("fingerprint", shifts.alias("shift")).select("shift", turned.alias("turned"))
    dealt = dealt.withColumn("bucket", F.shiftrightunsigned("turned", BITS - width))
    parts = F.ceil(F.col("count") / bucket_rows).cast("int")
    large = dealt.groupBy("shift", "bucket").count().where(F.col("count") > bucket_rows)
    own = F.pmod(F.xxhash64("turned"), F.col("parts")).cast("int")
    met = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other),
    )
    dealt = (
        dealt.join(large.select("shift", "bucket", parts.alias("parts")), ["shift", "bucket"], "left")
        .withColumn("part", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(met)))
        .repartition("shift", "bucket", "part")
        # Turned values are unsigned: flipping the top bit makes signed order the same.
        .sortWithinPartitions("shift", "part", F.col("turned").bitwiseXOR(F.lit(-(2**63))))
        .select("shift", "part", "turned")
    )
    return dealt.mapInArrow(lambda rows: _bucket_links(rows, width, max_bits), "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id among the documents reachable over links
    of at most ``max_bits`` differing bits, the document itself included. NULL
    and wordless texts have fingerprint zero and are linked like any other;
    repeated rows stay repeated; a group without any id has component NULL.
    """
    prints = stored(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
        "simhash",
    )
    grouped = components_of_edges(near_fingerprints(prints, max_bits))
    heads = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    heads = heads.join(grouped.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = heads.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = heads.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def row_digest(rows: DataFrame) -> Column:
    """A 64-bit digest of all columns of a row; maps count as their JSON text, as Spark doesn't hash them."""
    types = dict(rows.dtypes)
    return F.xxhash64(*[F.to_json(F.struct(rows[c])) if "map<" in types[c] else rows[c] for c in rows.columns])


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without near copies: of each group one row stays, that with the smallest doc_id.

    Among rows with equal ids a digest of the row decides; rows without an id
    stay only where their group has no other. Of rows that are equal in every
    column one stays.
    """
    digest = row_digest(docs)
    prints = docs.select("doc_id", digest.alias("row_hash"), fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    prints = stored(prints, "simhash")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    grouped = components_of_edges(near_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    heads = prints.groupBy("fingerprint").agg(F.min(row).alias("first")).join(grouped, "fingerprint", "left")
    heads = heads.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    kept = heads.groupBy("component").agg(F.min("first").alias("kept"))
    members = heads.join(kept, "component").select("fingerprint", "kept")
    rows = prints.join(members, "fingerprint").select("doc_id", "row_hash", row.eqNullSafe(F.col("kept")).alias("stays"))
    rows = rows.groupBy("doc_id", "row_hash").agg(F.first("stays").alias("stays"), F.count("*").alias("times"))
    marked = stored(rows.where("NOT stays OR times > 1"), "near-copies")

    def same(marks: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(marks["doc_id"]) & (digest == marks["row_hash"])

    single = docs.join(marked, same(marked), "left_anti")
    repeated = marked.where("stays")
    if repeated.isEmpty():
        return single
    # Only rows that occur several times have to meet, so that one of them stays.
    again = docs.join(repeated, same(repeated), "left_semi")
    again = again.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs["doc_id"], digest.alias("row_hash"))
    return single.union(again.dropDuplicates(["doc_id", "row_hash"]).select("document.*"))
