"""Array helpers that tasks use."""

import numpy as np
import pytest

from upkeep.functions.arrays import sort_pairs


@pytest.mark.parametrize(
    ("first_bits", "second_bits"),
    [(0, 0), (3, 2), (16, 16), (17, 16), (31, 32), (32, 32)],
)
def test_pairs_are_sorted_whatever_their_width(first_bits, second_bits):
    random = np.random.default_rng(0)
    first, second = (
        np.append(random.integers(2**bits, size=300), 2**bits - 1)
        for bits in (first_bits, second_bits)
    )
    assert list(zip(*sort_pairs(first, second))) == sorted(zip(first, second))


def test_no_pairs_stay_none():
    nothing = np.zeros(0, np.int64)
    assert [len(each) for each in sort_pairs(nothing, nothing)] == [0, 0]
