"""Words of many texts at once, as integer codes into a list of distinct words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class CodedWords(NamedTuple):
    """Text i has the words ``distinct[codes[k]]`` for k in starts[i] .. starts[i + 1]."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def coded_words(texts: pa.Array) -> CodedWords:
    """Split UTF-8 texts at ASCII white space; NULL texts have no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    # White space at either end of a text gives an empty piece there.
    real = (pc.binary_length(distinct).to_numpy(zero_copy_only=False) > 0)[codes] if len(codes) else np.ones(0, bool)
    before = np.concatenate(([0], np.cumsum(real)))
    return CodedWords(before[starts - starts[0]], codes[real], distinct)


def text_slices(texts: pa.Array, max_bytes: int = 1 << 24) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``max_bytes`` each, one text at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1 if len(sizes) else np.zeros(0, int)
    bounds = [0, *cuts.tolist(), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        if end > start:
            yield texts.slice(start, end - start)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges [starts[i], starts[i] + lengths[i]), one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
