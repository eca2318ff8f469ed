"""Find benchmark items inside documents, also with words changed, added or left out.

Edit distance is turned into Hamming distance by a random walk (the CGK
embedding): a sequence is copied out step by step, and each step stays on its
word or moves to the next as a random function of step and word says. Two
sequences a few edits apart fall into step again, so most of their steps agree.
A key made of the words at a few sampled steps is then equal with good chance,
and over ``repeats`` independent walks one key agrees almost surely.

Windows as long as an item start at every word of every text. Only windows that
share enough word pairs with the items can be within the allowed distance, so
the others are left out first, without loss. Each pair of window and item with
a common key is checked by its exact edit distance.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.llm.words import CodedWords, coded_words, spread, text_slices

SAMPLED_STEPS = 3
#: Items compared in one pass over the documents; a larger benchmark takes more passes.
ITEMS_PER_PASS = 50_000
#: Windows whose keys are worked out together.
WINDOWS_AT_ONCE = 1 << 14
#: Bytes of text searched together, which bounds a worker's memory.
SLICE_BYTES = 1 << 22
MATCH_TYPE = "array<struct<item:int,edits:int,end_word:int>>"
ARROW_MATCHES = pa.list_(pa.struct([("item", pa.int32()), ("edits", pa.int32()), ("end_word", pa.int32())]))


#: White space beyond ASCII, the zero-width space, and the full-width punctuation of East Asian texts.
GAPS = (
    r"[\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}"
    r"\x{3000}-\x{3003}\x{3008}-\x{3011}\x{3014}-\x{301F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
)
#: Scripts written without spaces between words: each character counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def split_words(texts: pa.Array) -> CodedWords:
    """The lower-cased words of items and documents alike, split at any Unicode white space."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    for pattern, spaced in ((GAPS, " "), (UNSPACED, r" \1 ")):
        found = pc.match_substring_regex(texts, pattern)
        if pc.any(found).as_py():
            changed = pc.replace_substring_regex(texts.filter(found), pattern, spaced)
            texts = pc.replace_with_mask(texts, found, changed)
    return coded_words(texts)


def plain_words(pieces: pa.Array) -> pa.Array:
    """Words without the ASCII punctuation around them."""
    return pc.utf8_trim(pieces, string.punctuation)


def mix(values: np.ndarray, salt: int) -> np.ndarray:
    """Pseudo-random 64-bit numbers from numbers and a salt."""
    x = values.astype(np.uint64) + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Walks(NamedTuple):
    """Random walks over windows of ``size`` words, the longest first.

    Walk r reads the words at ``sampled[r]``. Whether it moves on at a step is the
    top bit of the word times the odd number ``factors[r, step]``.
    """

    size: int
    sampled: np.ndarray
    factors: np.ndarray


def random_walks(size: int, repeats: int) -> Walks:
    """``repeats`` walks that are the same wherever they are drawn."""
    sampled = np.zeros((repeats, min(SAMPLED_STEPS, 2 * size)), np.int64)
    factors = np.zeros((repeats, 2 * size), np.uint64)
    for repeat in range(repeats):
        random = np.random.default_rng((repeat, size))
        sampled[repeat] = np.sort(random.choice(2 * size, sampled.shape[1], replace=False))
        factors[repeat] = random.integers(0, 2**63, 2 * size, np.uint64) * np.uint64(2) + np.uint64(1)
    order = np.argsort(-sampled[:, -1], kind="stable")
    return Walks(size, sampled[order], factors[order])


def walk_keys(words: np.ndarray, starts: np.ndarray, walks: Walks) -> np.ndarray:
    """A row of keys per walk, one for each window words[start : start + size]: the words at its sampled steps.

    ``words`` are random 64-bit numbers, one per distinct word.
    """
    at, ends = np.tile(starts, (len(walks.sampled), 1)), np.minimum(starts + walks.size, len(words) - 1)
    keys = np.full(at.shape, walks.size, np.uint64)
    for step in range(walks.sampled.max(initial=-1) + 1):
        under_way = np.count_nonzero(walks.sampled[:, -1] >= step)
        at = at[:under_way]
        here = words[np.minimum(at, ends)]
        reads = np.flatnonzero((walks.sampled[:under_way] == step).any(1))
        if len(reads):
            keys[reads] = mix(keys[reads] ^ np.where(at[reads] < ends, here[reads], np.uint64(0)), 1)
        at += (here * walks.factors[:under_way, step, None] >> np.uint64(63)).view(np.int64)
    return keys


class Region(NamedTuple):
    """Words [start, end) of a text that may hold an item."""

    text: int
    item: int
    start: int
    end: int


class ItemIndex:
    """The items of one pass: their words as codes, their word pairs, and their walk keys."""

    def __init__(self, texts: list[str | None], max_edit_share: float, repeats: int):
        self.share = max_edit_share
        starts, codes, distinct = split_words(pa.array(texts, pa.string()))
        plain = plain_words(distinct).to_pylist()
        split = [[plain[c] for c in codes[a:b] if plain[c]] for a, b in zip(starts, starts[1:])]
        numbers = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words), 1)}
        self.vocabulary = pa.array(numbers, pa.string())
        self.items = [np.array([numbers[w] for w in words], np.int64) for words in split]
        pairs = [self._pairs(item) for item in self.items if len(item) > 1]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))
        self.walks: dict[int, Walks] = {}
        self.keys: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        self.heads: dict[int, np.ndarray] = {}
        for size in {len(item) for item in self.items if len(item)}:
            numbers = np.array([i for i, item in enumerate(self.items) if len(item) == size])
            joined = self.random_words(np.concatenate([*(self.items[i] for i in numbers), [0]]))
            self.heads[size] = np.unique([self.items[i][: self.allowed(size) + 1] for i in numbers])
            self.walks[size] = random_walks(size, repeats)
            keys = walk_keys(joined, np.arange(len(numbers)) * size, self.walks[size])
            self.keys[size] = [(row[order], numbers[order]) for row, order in zip(keys, np.argsort(keys))]

    def _pairs(self, codes: np.ndarray) -> np.ndarray:
        return codes[:-1] * (len(self.vocabulary) + 1) + codes[1:]

    @staticmethod
    def random_words(codes: np.ndarray) -> np.ndarray:
        return mix(codes, 2)

    def allowed(self, size: int) -> int:
        """Edits allowed for an item of ``size`` words."""
        return int(self.share * size)

    def regions(self, starts: np.ndarray, codes: np.ndarray) -> list[Region]:
        """Where a common key suggests an item; text i has the words starts[i] to starts[i + 1]."""
        if len(codes) == 0:
            return []
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        shared = np.zeros(len(codes), bool)
        known = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0) & (text[:-1] == text[1:]))
        shared[known] = np.isin(codes[known] * (len(self.vocabulary) + 1) + codes[known + 1], self.pairs)
        before = np.concatenate(([0], np.cumsum(shared)))
        words = self.random_words(np.append(codes, 0))
        is_head = np.zeros(len(self.vocabulary) + 1, bool)
        hits = []
        for size, heads in sorted(self.heads.items()):
            # The nearest passage starts with a word of the item that at most the allowed edits precede.
            is_head[:] = False
            is_head[heads] = True
            near = np.flatnonzero(is_head[codes])
            # An edit breaks two pairs at most, and the window may miss as many words at its end.
            need = size - 1 - 3 * self.allowed(size)
            near = near[before[np.minimum(near + size - 1, len(codes))] - before[near] >= need]
            for at in range(0, len(near), WINDOWS_AT_ONCE):
                some = near[at : at + WINDOWS_AT_ONCE]
                for found, (keys, numbers) in zip(walk_keys(words, some, self.walks[size]), self.keys[size]):
                    first, last = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
                    window = np.repeat(some, last - first)
                    hits.append(np.column_stack([text[window], numbers[spread(first, last - first)], window]))
        if not hits or not len(hits := np.unique(np.concatenate(hits), axis=0)):
            return []
        # Hits of an item that lie close together in a text are one region.
        sizes = np.array([len(item) for item in self.items])[hits[:, 1]]
        apart = (hits[1:, :2] != hits[:-1, :2]).any(1) | (hits[1:, 2] - hits[:-1, 2] > sizes[1:])
        first = np.flatnonzero(np.concatenate(([True], apart)))
        last = np.append(first[1:], len(hits)) - 1
        margin = np.array([self.allowed(size) for size in sizes[first]])
        low = np.maximum(hits[first, 2] - margin, starts[hits[first, 0]])
        high = np.minimum(hits[last, 2] + sizes[first] + margin, starts[hits[first, 0] + 1])
        return [Region(*row) for row in np.column_stack([hits[first, :2], low, high]).tolist()]

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """The items in each text: number, edit distance in words, and the word after the passage."""
        starts, codes, distinct = split_words(texts)
        words = plain_words(distinct)
        number = pc.fill_null(pc.index_in(words, self.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        number[pc.equal(words, "").to_numpy(zero_copy_only=False)] = -1
        codes = number[codes]
        real = np.concatenate(([0], np.cumsum(codes >= 0)))
        starts, codes = real[starts], codes[codes >= 0]
        best: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for region in self.regions(starts, codes):
            item = self.items[region.item]
            edits, end = nearest_passage(item, codes[region.start : region.end])
            if edits <= self.allowed(len(item)) and edits < best[region.text].get(region.item, {"edits": 1 << 30})["edits"]:
                end_word = region.start + end - int(starts[region.text])
                best[region.text][region.item] = {"item": region.item, "edits": edits, "end_word": end_word}
        return [[found[item] for item in sorted(found)] for found in best]


def nearest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The least edit distance of ``item`` to any passage of ``words``, and where that passage ends."""
    along = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for i, word in enumerate(item.tolist(), 1):
        step = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate(([i], step)) - along) + along
    end = int(np.argmin(row))
    return int(row[end]), end


def matches(text: Column, index: ItemIndex) -> Column:
    """The items of an index found in a text column, as an array of (item, edits, end_word)."""

    @F.arrow_udf(MATCH_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([found for part in text_slices(texts, SLICE_BYTES) for found in index.find(part)], ARROW_MATCHES)

    return find(text)


def _passes(benchmark: DataFrame, item_col: str, text_col: str, max_edit_share: float, repeats: int):
    """Item ids and index of every pass: blocks of at most about ITEMS_PER_PASS items."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).distinct()
    blocks = -(-items.count() // ITEMS_PER_PASS)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for i in range(blocks):
        rows = items.where(block == i).orderBy("item_id", "text").collect()
        yield [row.item_id for row in rows], ItemIndex([row.text for row in rows], max_edit_share, repeats)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    repeats: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, edits, end_word.

    A passage matches within ``max_edit_share`` of the item's words as edits.
    Case, white space and punctuation around words don't count; in scripts without
    spaces every character is a word. Items of fewer than five words allow no edit by
    default, and one of a single word is found wherever that word stands: leave out of
    ``benchmark`` what is too short to tell a leak. NULL and empty texts and items
    match nothing; repeated documents give repeated rows.
    """
    found = None
    for item_ids, index in _passes(benchmark, item_col, text_col, max_edit_share, repeats):
        hits = docs.select(F.col(id_col).alias("doc_id"), F.explode(matches(F.col(text_col), index)).alias("hit"))
        names = docs.sparkSession.createDataFrame(
            list(enumerate(item_ids)), f"item int, item_id {benchmark.schema[item_col].dataType.simpleString()}"
        )
        hits = hits.select("doc_id", "hit.*").join(names, "item").select("doc_id", "item_id", "edits", "end_word")
        found = hits if found is None else found.union(hits)
    if found is None:
        item = F.lit(None).cast(benchmark.schema[item_col].dataType).alias("item_id")
        nothing = (F.lit(None).cast("int").alias(name) for name in ("edits", "end_word"))
        found = docs.select(F.col(id_col).alias("doc_id"), item, *nothing).where("false")
    return found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, max_edit_share: float = 0.2, repeats: int = 16, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all their columns unchanged."""
    for _, index in _passes(benchmark, "item_id", "text", max_edit_share, repeats):
        docs = docs.where(F.size(matches(F.col(text_col), index)) == 0)
    return docs
