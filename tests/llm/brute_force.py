"""Brute-force reference implementations of the text operators."""

import re
import struct
import zlib
from collections import Counter
from functools import cache

from tokenizers import Tokenizer
from xxhash import xxh64

from upkeep.llm.tokenizing import vocabulary_file

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@cache
def tokenizer(name):
    return Tokenizer.from_file(vocabulary_file(name))


def token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids):
    return zlib.crc32(pack_ids(ids))


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def simhash(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance `max_distance`."""
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            members += neighbours
            unvisited -= neighbours
        components |= dict.fromkeys(members, frozenset(members))
    return components


def text_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_pii_spans(text):
    def extract_digits(value):
        return re.findall("[0-9]", value)

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, match.start(), match.end())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
