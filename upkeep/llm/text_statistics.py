"""Exact full-text counts used by the quality rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from upkeep.functions.arrays import vector
from upkeep.llm.documents import split_batches
from upkeep.llm.survivors import select_keyed_texts

REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
    "n_top_word",
    "n_letters",
    "n_capitals",
    "n_letter_words",
)
_MAX_BATCH_BYTES = 2**20


def _factorize_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Return a zero-based integer code for each row. Two rows share a code if and only if they are equal."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return vector(packed.dictionary_encode().indices)


def _dictionary_encode_parts(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and dictionary code of each non-blank part, along with the dictionary."""
    parts = lists.flatten().dictionary_encode()
    codes = vector(parts.indices)
    non_blank = (
        vector(pc.binary_length(pc.ascii_trim_whitespace(parts.dictionary)))[codes] > 0
    )
    return (
        vector(pc.list_parent_indices(lists))[non_blank],
        codes[non_blank],
        parts.dictionary,
    )


def _in_repeated_window(text_indices: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window (n-gram) that occurs more than once in the same text."""
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_indices[:-last_offset] == text_indices[last_offset:])
    window_codes = _factorize_rows(
        [
            text_indices[starts],
            *(word_codes[starts + offset] for offset in range(REPEAT_WINDOW)),
        ]
    )
    repeated_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    covered = np.zeros(len(word_codes), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered


def _count_occurrences(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text index, code) pair."""
    pairs, counts = np.unique((text_indices << 32) | codes, return_counts=True)
    return pairs >> 32, counts


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    text_indices, word_codes, vocabulary = _dictionary_encode_parts(
        pc.ascii_split_whitespace(texts)
    )
    line_text_indices, line_codes, _ = _dictionary_encode_parts(
        pc.split_pattern(texts, "\n")
    )
    lengths = vector(pc.utf8_length(vocabulary))

    def count_matching_chars(pattern: str) -> np.ndarray:
        unmatched_lengths = pc.utf8_length(
            pc.replace_substring_regex(vocabulary, f"{pattern}+", "")
        )
        return (lengths - vector(unmatched_lengths))[word_codes]

    letter_counts = count_matching_chars(r"[\p{L}\p{M}]")
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, *_count_occurrences(text_indices, word_codes))
    is_doubled = (text_indices[1:] == text_indices[:-1]) & (
        word_codes[1:] == word_codes[:-1]
    )
    return {
        "n_words": count_per_text(text_indices),
        "word_chars": count_per_text(text_indices, lengths[word_codes]),
        "n_symbols": count_per_text(text_indices, count_matching_chars(SYMBOLS)),
        "n_lines": count_per_text(line_text_indices),
        "n_dup_lines": count_per_text(line_text_indices)
        - count_per_text(_count_occurrences(line_text_indices, line_codes)[0]),
        "n_repeat_words": count_per_text(
            text_indices[_in_repeated_window(text_indices, word_codes)]
        ),
        "n_doubled_words": count_per_text(text_indices[1:][is_doubled]),
        "n_top_word": top_word_counts,
        "n_letters": count_per_text(text_indices, letter_counts),
        "n_capitals": count_per_text(text_indices, count_matching_chars(r"\p{Lu}")),
        "n_letter_words": count_per_text(text_indices[letter_counts > 0]),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `text_key` and counts. All counts are 0 for a null or blank text.

    - `n_words`: words delimited by ASCII whitespace; `word_chars`: their total length in code points;
    - `n_symbols`, `n_letters`, `n_capitals`: characters in `SYMBOLS`, letters, and uppercase letters;
    - `n_letter_words`: words containing a letter; `n_top_word`: occurrences of the most frequent word;
    - `n_doubled_words`: words identical to the previous word;
    - `n_lines`: non-blank lines; `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once, including its first occurrence.
    """

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            counts = compute_text_counts(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text_key": batch["text_key"], **counts}
            )

    schema = ", ".join(f"{name} bigint" for name in ("doc_id", "text_key", *STATISTICS))
    return select_keyed_texts(docs).mapInArrow(compute_statistics, schema)
