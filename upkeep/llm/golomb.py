"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

n values distributed uniformly over a range u take about log2(u / n) + 1.5 bits each. The encoding stores the value
count and the divisor's exponent, then the remainders of all deltas, then their quotients in unary.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative integers."""
    deltas = np.diff(values, prepend=0)
    bit_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    remainders = np.unpackbits(
        deltas.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :bit_width]
    stop_bit_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    unary = np.zeros(stop_bit_positions[-1] + 1, np.uint8)
    unary[stop_bit_positions] = 1
    return (
        struct.pack(_HEADER, len(values), bit_width)
        + np.packbits(np.concatenate([remainders.ravel(), unary])).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    count, bit_width = struct.unpack_from(_HEADER, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
    )
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients << bit_width) | remainders)
