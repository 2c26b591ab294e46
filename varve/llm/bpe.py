"""Vectorized byte-level BPE encoding and decoding.

Instead of merging word by word, each task reads its partition in batches of about 8 MB,
deduplicates the words, and applies the merges to all of them at once in rank order. An inverted
index from token pair to positions locates the candidates for each merge, and only pairs adjacent
to a merged token are looked up again. No text is shuffled.
"""

import base64
import heapq
import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from varve.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    counts_to_offsets,
)
from varve.llm.batches import MEGABYTE, Columns, replace_column

# Pre-tokenization pattern: splits text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible leading bytes of a whitespace character in UTF-8.
_WHITE_SPACE_STARTS = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"

_ENCODE_BATCH_BYTES = 8 * MEGABYTE
_CHUNKS_PER_SPLIT = 20_000
_TEXTS_PER_CHECK = 128
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_NONE = -1


def default_ranks_path() -> str:
    """Return the path of the default rank file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@dataclass(frozen=True)
class Vocabulary:
    """A trained BPE vocabulary: ``tokens`` indexed by id, and all mergeable token pairs.

    A token's id is also the rank of the merge that produces it.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a tiktoken rank file. The file is only needed on the driver."""
        fields = Path(path or default_ranks_path()).read_bytes().split()
        return cls.of(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from token ranks, which must cover all 256 single bytes."""
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            pa.array(
                [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
                pa.binary(),
            ),
            np.array([ranks[bytes([value])] for value in range(256)], np.int32),
            pd.Index(np.array(list(merges), np.int64)),
            np.array([*merges.values(), _NONE], np.int32),
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each token pair, or -1 if the pair has no merge."""
        return self.merged_ids[
            self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, matching tiktoken's output without special tokens.

    Null and empty texts produce no tokens. All rows and other columns are preserved, except that
    an existing ``token_ids`` is overwritten. With ``verify``, a round-trip mismatch fails the job.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        data = texts.cast(pa.binary()).fill_null(b"")
        encoded = _encode_texts(data, vocabulary)
        if verify:
            _require_round_trip(encoded, data, vocabulary.tokens)
        return {"token_ids": encoded}

    return replace_column(
        docs_df, "text", encode_batch, "token_ids array<int>", _ENCODE_BATCH_BYTES
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` with the ``decoded`` bytes and the ``packed`` ids for a token file.

    Ids are packed as little-endian int32, with null ids as -1. Null lists are treated as empty.
    Null and out-of-vocabulary ids decode to U+FFFD. Other columns pass through.
    """
    decode_batch = partial(_decode_ids, tokens=vocabulary.tokens)
    return replace_column(
        encoded_df, "token_ids", decode_batch, "decoded binary, packed binary"
    )


def _require_round_trip(
    token_ids: pa.ListArray, texts: pa.Array, tokens: pa.Array
) -> None:
    for start in range(0, len(texts), _TEXTS_PER_CHECK):
        batch_slice = slice(start, start + _TEXTS_PER_CHECK)
        if not _decode_ids(token_ids[batch_slice], tokens)["decoded"].equals(
            texts[batch_slice]
        ):
            raise ValueError("the token ids of a text do not decode to that text")


def _decode_ids(token_ids: pa.ListArray, tokens: pa.Array) -> Columns:
    ids = token_ids.flatten().fill_null(_NONE).to_numpy()
    row_offsets = counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
    data, byte_offsets = to_byte_buffer(tokens.take(valid_ids).fill_null(_REPLACEMENT))
    return {
        "decoded": to_binary_array(data, byte_offsets[row_offsets]),
        "packed": to_binary_array(
            ids.astype("<i4", copy=False).view(np.uint8), 4 * row_offsets
        ),
    }


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Split texts into chunks, then words, and encode them, deduplicating at both levels."""
    chunks = _split_into_chunks(texts)
    distinct_chunks = chunks.values.dictionary_encode()
    words = _pretokenize(distinct_chunks.dictionary)
    distinct_words = words.values.dictionary_encode()
    word_token_ids = _apply_merges(distinct_words.dictionary, vocabulary)
    chunk_token_ids = _concat_parts(word_token_ids.take(distinct_words.indices), words)
    return _concat_parts(chunk_token_ids.take(distinct_chunks.indices), chunks)


def _concat_parts(parts: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate the per-element lists in ``parts`` into one list per row of ``groups``."""
    return pa.ListArray.from_arrays(parts.offsets.take(groups.offsets), parts.values)


def _split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split before spaces not followed by whitespace, where ``SPLIT_PATTERN`` always splits too."""
    data, offsets = to_byte_buffer(texts)
    may_be_whitespace = np.zeros(256, bool)
    may_be_whitespace[list(_WHITE_SPACE_STARTS)] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~may_be_whitespace[data[1:][spaces]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _pretokenize(chunks: pa.Array) -> pa.ListArray:
    """Split each chunk into words. Invalid UTF-8 bytes are preserved and treated as punctuation."""
    pattern = SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(
        r"\S", r"\P{White_Space}"
    )
    find_words = regex.compile(pattern).findall
    codec_args = ("utf-8", "surrogateescape")

    def split_chunk(chunk: bytes) -> list[bytes]:
        if chunk.removeprefix(b" ").isalpha():
            return [chunk]
        return [
            word.encode(*codec_args) for word in find_words(chunk.decode(*codec_args))
        ]

    starts = range(0, len(chunks) + 1, _CHUNKS_PER_SPLIT)
    batches = (
        chunks.slice(start, _CHUNKS_PER_SPLIT).to_numpy(False) for start in starts
    )
    list_type = pa.list_(pa.binary())
    return pa.concat_arrays(
        [pa.array(list(map(split_chunk, batch)), list_type) for batch in batches]
    )


class _PairIndex:
    """Inverted index from merge rank to the positions of matching adjacent token pairs."""

    def __init__(self) -> None:
        self._postings: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, merge_ranks: np.ndarray) -> None:
        """Index positions by merge rank, skipping those with no merge."""
        order = merge_ranks.argsort()
        positions = positions[order]
        merge_ranks = merge_ranks[order]
        starts = [0, *((merge_ranks[1:] != merge_ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            merge_ranks[starts].tolist(), starts, [*starts[1:], len(merge_ranks)]
        ):
            if rank == _NONE:
                continue
            if rank not in self._postings:
                heapq.heappush(self._ranks, rank)
            self._postings.setdefault(rank, []).append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest merge rank and its positions, some of which may be stale."""
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._postings.pop(rank))


def _apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply BPE merges in rank order and return the token ids of each word.

    Each word is a doubly linked list of tokens, each stored at the position of its first byte.
    Links at word boundaries point to a shared sentinel position that holds no token.
    """
    data, offsets = to_byte_buffer(words)
    sentinel = len(data)
    positions = np.arange(sentinel + 1, dtype=np.int32)
    token_ids = np.append(vocabulary.byte_ids[data], np.int32(_NONE))
    prev_pos, next_pos = positions - 1, positions + 1
    prev_pos[offsets], next_pos[offsets - 1] = sentinel, sentinel
    merge_ranks = vocabulary.merge_of(token_ids, token_ids[next_pos])
    index = _PairIndex()
    index.add(positions, merge_ranks)

    while index:
        rank, candidates = index.pop()
        left = candidates[merge_ranks[candidates] == rank]
        if not len(left):
            continue
        if (merge_ranks[next_pos[left]] == rank).any():
            left = _leftmost_disjoint(np.sort(left), next_pos)
        right = next_pos[left]
        token_ids[left], token_ids[right], merge_ranks[right] = rank, _NONE, _NONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        predecessors = prev_pos[left]
        affected = np.concatenate((left, predecessors[token_ids[predecessors] != rank]))
        merge_ranks[affected] = vocabulary.merge_of(
            token_ids[affected], token_ids[next_pos[affected]]
        )
        index.add(affected, merge_ranks[affected])

    token_positions = np.flatnonzero(token_ids != _NONE)
    return to_list_array(
        token_ids[token_positions], np.searchsorted(token_positions, offsets)
    )


def _leftmost_disjoint(
    sorted_positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select non-overlapping pairs from left to right, e.g. in a run of one repeated character."""
    indices = np.arange(len(sorted_positions))
    is_run_start = np.append(
        True, next_pos[sorted_positions[:-1]] != sorted_positions[1:]
    )
    return sorted_positions[
        (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
    ]
