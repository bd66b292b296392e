"""Word splitting and caching, so expensive work runs once per distinct word instead of once per occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from upkeep.functions.arrays import vector
from upkeep.llm.documents import get_bytes_and_offsets, to_binary_column

MEMO_BYTES = 64 * 2**20
WORDS_PER_CALL = 2048


def find_split_offsets(data: np.ndarray, separable: np.ndarray) -> np.ndarray:
    """Return the offsets in `data` between adjacent bytes a and b where `separable[a, b]` is true."""
    return (
        np.flatnonzero(separable.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]])
        + 1
    )


def split_words(
    texts: pa.Array, find_splits: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts losslessly into words. Return the dictionary-encoded words and each text's offset into them."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[find_splits(data)] = True
    offsets = np.flatnonzero(is_boundary)
    return to_binary_column(data, offsets).view(
        pa.string()
    ).dictionary_encode(), np.searchsorted(offsets, text_offsets)


class WordCache:
    """Caches the result of `compute` per word. When full, evicts all words except those in the latest lookup."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]) -> None:
        self.compute = compute
        self.words = pa.array([], pa.string())
        self.values = compute([])

    def lookup(self, distinct_words: pa.Array) -> pa.Array:
        """Return the values for `distinct_words` in input order, computing any cache misses."""
        indices = pc.index_in(self.words, distinct_words)
        is_requested = indices.is_valid()
        hit_indices = vector(indices.drop_null())
        miss_indices = np.setdiff1d(
            np.arange(len(distinct_words)), hit_indices, assume_unique=True
        )
        misses = distinct_words.take(miss_indices)
        cached = self.values.filter(is_requested)
        computed = [
            self.compute(misses[i : i + WORDS_PER_CALL].to_pylist())
            for i in range(0, len(misses), WORDS_PER_CALL)
        ]

        if self.words.nbytes + self.values.nbytes > MEMO_BYTES:
            self.words, self.values = self.words.filter(is_requested), cached
        self.words, self.values = pa.concat_arrays(
            [self.words, misses]
        ), pa.concat_arrays([self.values, *computed])
        return pa.concat_arrays([cached, *computed]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
