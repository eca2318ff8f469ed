"""Group the spelling variants of words: each word and the common word it is one edit away from.

Two words are near if one inserted, deleted or replaced character turns one into
the other. One edit cannot touch two bigrams that share no character, so of two
such bigrams of a word, its pivots, one also stands in every near word, at the
same distance from the word's start or end. Bigrams are ranked by how many words
have them. The prefix of a word is its three rarest bigrams, which always hold
two disjoint ones; the pivots are the pair with the fewest index entries, found
by dynamic programming along the word. Of two near words, one has a pivot in the
other's prefix, so the pivots of all words are looked up among the prefixes.

The position limit: beside the shared bigram, one side of the word is unchanged
and so is one half of the other side. All of that is in the key of the lookup,
which keeps candidates few also where all words are made of the same syllables.
The exact edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.llm.words import text_slices
from boardlens.session import stored

#: Bigrams are counted in this many buckets, whatever the alphabet.
GRAM_BUCKETS = 1 << 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters (ASCII and U+00C0 to U+00FF) of a text, A-Z in lower case."""
    runs = F.split(F.translate(text, UPPER, LOWER), "[^a-zÀ-ÿ]+")
    return F.filter(runs, lambda run: run != "")


def _same_length_words(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and code points (one row per word) of the words of each length."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        text = "".join(words.take(pa.array(places)).to_pylist())
        yield places, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(places), length).astype(np.uint64)


def _grams(points: np.ndarray) -> np.ndarray:
    """The bucket of each bigram."""
    return ((points[:, :-1] << np.uint64(21) | points[:, 1:]) * MULTIPLIER >> np.uint64(48)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(GRAM_BUCKETS, np.int64)
    for batch in batches:
        for words in text_slices(batch["word"]):
            for _, points in _same_length_words(words):
                counts += np.bincount(_grams(points).ravel(), minlength=GRAM_BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["gram", "n"])


def gram_counts(words: DataFrame) -> np.ndarray:
    """How often each bucket of bigrams occurs in the distinct words of at least two characters."""
    counts = np.zeros(GRAM_BUCKETS, np.int64)
    for row in words.select("word").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def choose_pivots(costs: np.ndarray, in_prefix: np.ndarray) -> np.ndarray:
    """The places of the two disjoint prefix bigrams of least total cost, for each row of words."""
    unusable = np.iinfo(np.int64).max // 4
    costs = np.where(in_prefix, costs, unusable)
    rows = np.arange(len(costs))
    first, total, pivots = np.zeros(len(costs), np.int64), np.full(len(costs), unusable * 3), np.zeros((len(costs), 2), np.int64)
    for second in range(2, costs.shape[1]):
        # The cheapest bigram that ends before the second one starts.
        first = np.where(costs[:, second - 2] < costs[rows, first], second - 2, first)
        cost = costs[rows, first] + costs[:, second]
        better = cost < total
        total = np.where(better, cost, total)
        pivots[better] = np.column_stack([first, np.full(len(costs), second)])[better]
    return pivots


class _Keys:
    """Lookup keys of bigrams of words of one length, from hashes of all their beginnings and ends."""

    def __init__(self, points: np.ndarray):
        count, self.length = points.shape
        self.heads, self.tails = (np.zeros((count, self.length + 1), np.uint64) for _ in range(2))
        for i in range(self.length):
            self.heads[:, i + 1] = (self.heads[:, i] + points[:, i] + np.uint64(1)) * MULTIPLIER
            self.tails[:, i + 1] = (self.tails[:, i] + points[:, -1 - i] + np.uint64(1)) * MULTIPLIER

    def of(self, words: np.ndarray, at: np.ndarray, grow: int) -> list[np.ndarray]:
        """Keys of the bigrams at ``at``; the changed side is halved as if it had ``grow`` more characters."""
        keys = []
        for mine, other, before in ((self.heads, self.tails, at), (self.tails, self.heads, self.length - 2 - at)):
            half = np.maximum(self.length - 2 - before + grow, 0) // 2
            # Unchanged: this side with the bigram, then the half next to it, or the half at the far end.
            near = mine[words, before + 2 + half] ^ (before * 4 + 1).astype(np.uint64) * MULTIPLIER
            far = mine[words, before + 2] ^ (other[words, half] + np.uint64(2)) * MULTIPLIER
            keys += [near, far]
        side = np.array([0, 0, 1, 1], np.uint64)
        return [(key ^ key >> np.uint64(29)) * MULTIPLIER + tag for key, tag in zip(keys, side)]


def _lookup_keys(words: pa.Array, counts: np.ndarray, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Places of words, their keys, and whether these are of pivots or of prefixes."""
    for places, points in _same_length_words(words):
        grams, keys = _grams(points), _Keys(points)
        rank = ranks[grams]
        in_prefix = rank <= np.partition(rank, 2, axis=1)[:, 2:3]
        pivots = choose_pivots(counts[grams], in_prefix)
        rows = np.repeat(np.arange(len(places)), 2)
        for grow in (-1, 1):
            for key in keys.of(rows, pivots.ravel(), grow):
                yield places[rows], key, True
        rows, at = np.nonzero(in_prefix)
        for key in keys.of(rows, at, 0):
            yield places[rows], key, False


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one edit apart, in both directions: word, n, near, near_n.

    ``words`` holds distinct words of at least four characters with a number n.
    """
    counts = gram_counts(words)
    ranks = np.empty(GRAM_BUCKETS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(GRAM_BUCKETS)

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_slices(batch["word"]):
                for places, keys, pivot in _lookup_keys(part, counts, ranks):
                    chosen = batch.take(pa.array(places + start))
                    columns = [pa.array(keys.view(np.int64)), pa.array(np.full(len(places), pivot)), *chosen.columns]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "pivot", "word", "n"])
                start += len(part)

    keyed = words.select("word", "n").mapInArrow(with_keys, "key long, pivot boolean, word string, n long")
    pivots = keyed.where("pivot").select("key", "word", "n")
    prefixes = keyed.where("NOT pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = pivots.join(prefixes.hint("merge"), "key").where(F.levenshtein("word", "near", 1) == 1)
    names = ("word", "n", "near", "near_n")
    swapped = F.struct(*[F.col(old).alias(new) for old, new in zip(("near", "near_n", "word", "n"), names)])
    return found.select(F.inline(F.array(F.struct(*names), swapped))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word of the chain that starts at each word with a form.

    Every round doubles the length of the steps. Counts grow by the ratio along a
    chain, so chains are short.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "word-steps")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved"))
        moved = stored(moved, "word-steps")
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, min_ratio: int = 2) -> DataFrame:
    """Each distinct word with its number of near words, its form and its root.

    ``words`` has one row per occurrence, in column ``word``; other columns are
    ignored, NULL is no word. Words shorter than ``min_length`` characters (four at
    least) or rarer than ``min_count`` take no part. The form of a word is its most
    frequent near word (ties: the first in code-point order) if that is
    ``min_ratio`` times as frequent, at least 2; the root is the end of the chain of
    forms, the word itself if it has none.

    Returns word, form, root, n (occurrences), n_near and form_n; no row without words.
    """
    if min_length < 4 or min_ratio < 2:
        raise ValueError("words need four characters at least, and forms twice the count of their variants")
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.where(F.col("n") >= min_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = near_pairs(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.minus_n") >= min_ratio * F.col("n")
    # Word lists grow with the texts: the joins sort them, as a hash table of one would pass through the driver.
    formed = counted.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.minus_n")).alias("form_n"),
    )
    formed = stored(formed, "word-forms")
    rooted = formed.join(_roots(formed.where("form IS NOT NULL")).hint("merge"), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
