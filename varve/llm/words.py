"""Vectorized tokenization and word hashing for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from varve.llm.arrays import to_byte_buffer, sliding_integer_view, counts_to_offsets

# The seed of Spark's ``xxhash64``, and the five primes of the XXH64 algorithm.
_SEED = 42
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
# Inputs of this length or more take the algorithm's striped path.
_STRIPE_BYTES = 32
_SPANS_IN_CACHE = 1 << 15


@dataclass(frozen=True)
class Words:
    """Byte spans delimited by ASCII whitespace. ``firsts`` indexes each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool) -> "Words":
        """Tokenize ``texts``, optionally lowercasing ASCII letters. Nulls yield no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, offsets = to_byte_buffer(pc.ascii_lower(padded) if lower_case else padded)
        boundaries = np.flatnonzero(np.diff(_is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def single_spaced(self) -> "Words":
        """Normalize whitespace to one space after each word, so an n-gram is one byte span."""
        word_mask = _is_word_byte(self.data)
        data = self.data[word_mask | np.roll(word_mask, 1)]
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = ord(" ")
        return Words(data, offsets[:-1], offsets[1:] - 1, self.firsts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Much cheaper than XXH64 for words up to 16 bytes."""
        lanes = sliding_integer_view(np.append(self.data, np.zeros(8, np.uint8)), 8)
        lengths = (self.ends - self.starts).view(np.uint64)
        hashes = np.empty_like(lengths)
        for chunk_start in range(0, len(lengths), _SPANS_IN_CACHE):
            chunk = slice(chunk_start, chunk_start + _SPANS_IN_CACHE)
            prefix = lanes[self.starts[chunk]] << 64 - 8 * np.minimum(lengths[chunk], 8)
            hashes[chunk] = _avalanche(prefix + lengths[chunk] * _PRIME_1)
        indices = np.flatnonzero(lengths > 8)
        hashes[indices] = _avalanche(hashes[indices] ^ lanes[self.ends[indices] - 8])
        indices = indices[lengths[indices] > 16]
        hashes[indices] = xxh64(self.data, self.starts[indices], self.ends[indices])
        return hashes


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 of each span of ``data``. Matches Spark's ``xxhash64``, but unsigned."""
    lengths = ends - starts
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _SPANS_IN_CACHE):
        chunk = slice(chunk_start, chunk_start + _SPANS_IN_CACHE)
        hashes[chunk] = _short_xxh64(
            data, starts[chunk], lengths[chunk] & (_STRIPE_BYTES - 1)
        )
    long_indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    view = data.data
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = [
        xxhash.xxh64_intdigest(view[start:end], _SEED) for start, end in spans
    ]
    return hashes


def _short_xxh64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans under 32 bytes. Each step consumes 8, 4 or 1 bytes from spans with enough left."""
    state = lengths.astype(np.uint64) + (_SEED + _PRIME_5)
    sizes = lengths.astype(np.uint8)
    for offset in (0, 8, 16):
        indices = np.flatnonzero(sizes >= offset + 8)
        lane = sliding_integer_view(data, 8)[starts[indices] + offset]
        mixed = state[indices] ^ rotate_left(lane * _PRIME_2, 31) * _PRIME_1
        state[indices] = rotate_left(mixed, 27) * _PRIME_1 + _PRIME_4
    indices = np.flatnonzero(sizes & 4 > 0)
    lane = sliding_integer_view(data, 4)[
        starts[indices] + (sizes[indices] & 24)
    ].astype(np.uint64)
    state[indices] = (
        rotate_left(state[indices] ^ lane * _PRIME_1, 23) * _PRIME_2 + _PRIME_3
    )
    tail_starts = starts + (sizes & 28)
    for offset in (0, 1, 2):
        indices = np.flatnonzero(sizes & 3 > offset)
        lane = data[tail_starts[indices] + offset].astype(np.uint64)
        state[indices] = rotate_left(state[indices] ^ lane * _PRIME_5, 11) * _PRIME_1
    return _avalanche(state)


def _avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    """Rotate unsigned 64-bit values left by ``bits``."""
    return values << bits | values >> (64 - bits)
