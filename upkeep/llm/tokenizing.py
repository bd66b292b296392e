"""Tokenize text using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from upkeep.functions.arrays import vector
from upkeep.llm.documents import broadcast_with_worker_cache
from upkeep.llm.words import WordCache, split_words, find_split_offsets

END_ID = 2
# Binary columns named `ids` hold little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Tokenizer steps that never cross a word boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Chinese and Japanese have no spaces, so split between their letters (hiragana, katakana, ideographs) and punctuation.
_UNSPACED_LETTERS = np.r_[0x3041:0x3097, 0x30A1:0x30FB, 0x4E00:0x9FA6]
_CLAUSE_MARKS = "、。，！？：；"
# The first two bytes of every three-byte UTF-8 whitespace character.
_MULTIBYTE_SPACE_PREFIXES = (0xE19A, 0xE280, 0xE281, 0xE380)


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _encodes_words_independently(config: dict) -> bool:
    """Return whether encoding word by word is known to produce the same token ids as encoding the whole text."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *split_steps, last_step = (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if pre_tokenizer
        else [{"type": None}]
    )
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and last_step["type"] == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        and not config["model"].get("dropout")
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
    )


def _separable_bytes(config: dict) -> np.ndarray:
    """Build a byte-pair table of safe splits: where whitespace starts or punctuation follows a letter or digit."""
    separable = np.zeros((256, 256), bool)
    if _encodes_words_independently(config):
        separable[ord("!") :, list(string.whitespace.encode())] = True
        letters_and_digits = (string.ascii_letters + string.digits).encode()
        separable[
            np.ix_(list(letters_and_digits), list(string.punctuation.encode()))
        ] = True
        for token in config["added_tokens"]:
            token_bytes = list(token["content"].encode())
            separable[token_bytes[:-1], token_bytes[1:]] = False
    return separable


def _separable_marks(config: dict) -> list[int]:
    """Return the code points of the CJK punctuation marks that are safe to split before."""
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    return (
        [ord(mark) for mark in _CLAUSE_MARKS if mark not in added_token_chars]
        if _encodes_words_independently(config)
        else []
    )


def _find_clause_boundaries(data: np.ndarray, marks: list[int]) -> np.ndarray:
    """Return the UTF-8 byte offsets where one of `marks` follows a Chinese or Japanese letter."""
    starts = np.flatnonzero((data & 0xF0) == 0xE0)
    high, middle, low = (data[starts + i].astype(np.uint16) for i in range(3))
    code_points = (high & 0x0F) << 12 | (middle & 0x3F) << 6 | (low & 0x3F)
    return starts[1:][
        (np.diff(starts) == 3)
        & np.isin(code_points[:-1], _UNSPACED_LETTERS)
        & np.isin(code_points[1:], marks)
    ]


class TextEncoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`, using a per-word cache.

    This is several times faster on prose and reduces memory use, since the library allocates hundreds of bytes per
    input byte in a call. Falls back to encoding whole texts if a tokenizer step might cross word boundaries.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.separable = _separable_bytes(config)
        self.marks = _separable_marks(config)
        self.memo = WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        offsets = find_split_offsets(data, self.separable)
        # Never split a run of whitespace, even if it starts with a non-ASCII character.
        third_last, second_last = (
            data.take(offsets - lookback, mode="clip").astype(np.uint16)
            for lookback in (3, 2)
        )
        after_multibyte_space = (second_last == 0xC2) | np.isin(
            third_last << 8 | second_last, _MULTIBYTE_SPACE_PREFIXES
        )
        return np.concatenate(
            [offsets[~after_multibyte_space], _find_clause_boundaries(data, self.marks)]
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending `end_id` to each text if given."""
        words, text_offsets = split_words(texts, self._find_cuts)
        encoded = self.memo.lookup(words.dictionary).take(words.indices)
        token_ids = vector(encoded.flatten()).astype(ID_TYPE, copy=False)
        offsets = vector(encoded.offsets)[text_offsets].astype(np.int64)
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Broadcast the tokenizer and return a getter for the worker's cached encoder. Executors don't need the file."""
    return broadcast_with_worker_cache(
        spark, TextEncoder, Path(tokenizer_file).read_bytes()
    )
