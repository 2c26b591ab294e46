"""Tests that nearly identical words and keys do not collide."""

import numpy as np
import pyarrow as pa
import pytest

from varve.llm.shards import distinct
from varve.llm.words import Words


def test_word_hash_uses_every_byte_and_ignores_surrounding_text():
    originals = ["a" * length for length in range(1, 40)]
    mutated = [
        w[:n] + byte + w[n + 1 :]
        for w in originals
        for n in range(len(w))
        for byte in "b\0"
    ]
    words = [*originals, *mutated]
    hashes = Words.of(pa.array([" ".join(words)]), lower_case=False).hashes().tolist()
    assert len(set(hashes)) == len(words)
    assert (
        Words.of(pa.array(words[::-1]), lower_case=False).hashes().tolist()
        == hashes[::-1]
    )


@pytest.mark.parametrize(
    "keys", [[], [7], [3, 1, 2, 1, 3, 0, -1, 2**63 - 1, -(2**63), -1]]
)
def test_keys_differing_only_in_low_bits_are_distinct(keys):
    inverse_indices, unique_indices = distinct(np.array(keys, np.int64))
    assert len(unique_indices) == len(set(keys))
    assert [keys[index] for index in unique_indices[inverse_indices]] == keys
