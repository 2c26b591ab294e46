"""Prefix-free parsing (Boucher et al., 2019) and the suffix ordering derived from it.

A *trigger* is a string whose rolling hashes meet a condition, and a *phrase* is the text from just
after the start of one trigger to the end of the next. No phrase suffix that contains the whole
trigger is a prefix of another such suffix. Two corpus suffixes can therefore be compared by their
phrase suffixes in the dictionary of distinct phrases, with ties broken by the parse suffixes that
follow them. Repeated text grows the parse but not the dictionary.

Suffixes are sorted only up to the minimum match length. This module implements the steps within a
single task; :mod:`varve.llm.suffix_dedup` distributes them across a cluster.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from varve.llm.arrays import (
    factorize,
    expand_group_indices,
    sliding_integer_view,
    counts_to_offsets,
)

# A phrase's document key and the byte offset of its trigger within that document.
LOCATION_DTYPE = np.dtype(
    [("doc_order", "<i8"), ("text_hash", "<i8"), ("position", "<i4")]
)

_HASHED_BYTES = 4
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_TRIGGERS_PER_STEP = 400_000


@dataclass(frozen=True)
class Phrases:
    """Parse entries, each with a location in ``places`` and a row in ``contexts``.

    An entry represents the suffixes that start ``shortest_lead`` to ``longest_lead`` bytes before
    its trigger. Its row contains the phrase, as much following text as those suffixes need, and
    the two leads. Triggers are aligned across rows, and unused bytes are zero.
    """

    places: np.ndarray
    contexts: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Phrases"]) -> "Phrases":
        """Concatenate the entries of all ``parts``."""
        locations = np.concatenate([part.places for part in parts])
        return cls(locations, np.concatenate([part.contexts for part in parts]))

    def __len__(self) -> int:
        return len(self.places)

    def take(self, indices: np.ndarray) -> "Phrases":
        """Return the entries at the given indices."""
        return Phrases(self.places.take(indices), self.contexts.take(indices, axis=0))

    def where(self, mask: np.ndarray) -> "Phrases":
        """Return the entries where ``mask`` is true."""
        return self.take(np.flatnonzero(mask))

    @property
    def longest_lead(self) -> np.ndarray:
        """The distance in bytes from the start of each entry's first suffix to its trigger."""
        return self.contexts[:, -2].astype(np.int64)

    @property
    def shortest_lead(self) -> np.ndarray:
        """The distance in bytes from the start of each entry's last suffix to its trigger."""
        return self.contexts[:, -1].astype(np.int64)


@dataclass(frozen=True)
class PrefixFreeParser:
    """A parser that guarantees a trigger in every string of ``depth`` bytes.

    A string is a trigger if its minimum rolling hash is its first or its last: a closed syncmer
    (Edgar, 2021). Unlike a modulo test on the hash, this bounds the phrase length. Suffixes whose
    first ``depth`` bytes match therefore share their first trigger, and can be sorted independently
    of suffixes with a different trigger.
    """

    depth: int

    def __post_init__(self) -> None:
        if not 12 <= self.depth <= 500:
            raise ValueError("the length of a match must be from 12 to 500 bytes")

    @property
    def hashes_per_trigger(self) -> int:
        """The maximum number of rolling hashes in a trigger. Phrases average half as many bytes."""
        return (self.depth - _HASHED_BYTES + 3) // 2

    @property
    def max_lead(self) -> int:
        """The maximum distance in bytes from the start of a suffix to its first trigger."""
        return self.depth - (self.hashes_per_trigger + _HASHED_BYTES - 1)

    @property
    def row_bytes(self) -> int:
        """The width of :attr:`Phrases.contexts`."""
        return self.max_lead + self.depth + 2

    def parse(
        self, data: np.ndarray, offsets: np.ndarray, documents: np.ndarray
    ) -> Iterator[Phrases]:
        """Yield entries for every text suffix of at least ``depth`` bytes.

        ``offsets`` delimits the texts, and ``documents`` has a ``LOCATION_DTYPE`` record for each.
        """
        padded = np.pad(data, (self.max_lead, self.row_bytes))
        windows = sliding_window_view(padded, self.row_bytes)
        triggers = np.concatenate(([-1], self._triggers(data)))
        for chunk_start in range(0, len(triggers) - 1, _TRIGGERS_PER_STEP):
            chunk = triggers[chunk_start : chunk_start + _TRIGGERS_PER_STEP + 1]
            prev_starts, starts = chunk[:-1], chunk[1:]
            text_idx = np.repeat(
                np.arange(len(documents)), np.diff(np.searchsorted(starts, offsets))
            )
            longest_lead = starts - np.maximum(prev_starts + 1, offsets[text_idx])
            shortest_lead = np.maximum(starts + self.depth - offsets[text_idx + 1], 0)
            valid = np.flatnonzero(shortest_lead <= longest_lead)
            starts, text_idx = starts[valid], text_idx[valid]
            locations = documents.take(text_idx)
            locations["position"] = starts - offsets[text_idx]
            yield Phrases(
                locations,
                self._trimmed(
                    windows[starts], longest_lead[valid], shortest_lead[valid]
                ),
            )

    def one_per_suffix(self, phrases: Phrases) -> Phrases:
        """Expand to one entry per suffix, keeping only that suffix's first ``depth`` bytes."""
        entry_idx, lead = _suffixes(phrases)
        expanded = phrases.take(entry_idx)
        return Phrases(expanded.places, self._trimmed(expanded.contexts, lead, lead))

    def trigger_hashes(self, phrases: Phrases) -> np.ndarray:
        """Hash each entry's trigger."""
        return _hash_columns(phrases.contexts, self.max_lead, self.depth)

    def context_hashes(self, phrases: Phrases) -> np.ndarray:
        """Hash each entry's full context row."""
        return _hash_columns(phrases.contexts, 0, self.row_bytes)

    def suffix_array(
        self, phrases: Phrases
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the entries' suffixes by their first ``depth`` bytes.

        Returns each suffix's entry index, its lead, and whether those bytes match the previous
        suffix's.
        """
        entry_idx, lead = _suffixes(phrases)
        phrase_rank = self._dictionary_ranks(phrases, entry_idx, lead)
        parse_rank = _ranks(phrases.contexts[:, self.max_lead : -2])
        order = np.argsort(phrase_rank * len(phrases) + parse_rank[entry_idx])
        entry_idx = entry_idx[order]
        lead = lead[order]
        phrase_rank = phrase_rank[order]

        ties = np.flatnonzero(phrase_rank[1:] == phrase_rank[:-1]) + 1
        trailing_bytes = phrases.contexts[:, self.depth : -2]
        within_depth = np.arange(self.max_lead) < (self.max_lead - lead[ties])[:, None]
        mismatches = (
            trailing_bytes[entry_idx[ties]] != trailing_bytes[entry_idx[ties - 1]]
        )
        is_duplicate = np.zeros(len(entry_idx), bool)
        is_duplicate[ties] = ~(mismatches & within_depth).any(axis=1)
        return entry_idx, lead, is_duplicate

    def _dictionary_ranks(
        self, phrases: Phrases, entry_idx: np.ndarray, lead: np.ndarray
    ) -> np.ndarray:
        """Rank the suffixes of the distinct phrases, and return the rank of each given suffix."""
        phrase_ids = factorize(phrases.contexts[:, np.r_[: self.depth, -2]])
        dictionary = phrases.take(np.unique(phrase_ids, return_index=True)[1])
        suffix_counts = dictionary.longest_lead + 1
        dict_idx, dict_lead = expand_group_indices(suffix_counts)
        padded = np.pad(
            dictionary.contexts[:, : self.depth], ((0, 0), (0, self.max_lead))
        )
        suffixes = sliding_window_view(padded, self.depth, axis=1)[
            dict_idx, self.max_lead - dict_lead
        ]
        return _ranks(suffixes)[
            counts_to_offsets(suffix_counts)[phrase_ids[entry_idx]] + lead
        ]

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        """Find trigger start offsets. The rolling hash is the bytes' base-256 value, scrambled."""
        hashes = sliding_integer_view(data, _HASHED_BYTES) * _HASH_MULTIPLIER_32
        minima, span = hashes, 1
        while span < self.hashes_per_trigger:
            step = min(span, self.hashes_per_trigger - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return np.flatnonzero(
            (hashes[: len(minima)] == minima) | (hashes[span - 1 :] == minima)
        )

    def _trimmed(
        self, rows: np.ndarray, longest_lead: np.ndarray, shortest_lead: np.ndarray
    ) -> np.ndarray:
        col_idx = np.arange(self.row_bytes)
        lead = np.arange(self.max_lead + 1)[:, None]
        rows *= (
            (col_idx >= self.max_lead - lead)
            .astype(np.uint8)
            .take(longest_lead, axis=0)
        )
        truncated = np.flatnonzero(shortest_lead)
        rows[truncated] *= col_idx < self.row_bytes - 2 - shortest_lead[truncated, None]
        rows[:, -2], rows[:, -1] = longest_lead, shortest_lead
        return rows


def _suffixes(phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    entry_idx, lead_offset = expand_group_indices(
        phrases.longest_lead - phrases.shortest_lead + 1
    )
    return entry_idx, phrases.shortest_lead[entry_idx] + lead_offset


def _ranks(rows: np.ndarray) -> np.ndarray:
    """Return the lexicographic rank of each row of bytes. Equal rows share a rank."""
    strings = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
    return np.unique(strings, return_inverse=True)[1]


def _hash_columns(rows: np.ndarray, start: int, end: int) -> np.ndarray:
    state = np.zeros(len(rows), np.uint64)
    for offset in [*range(start, end - 8, 8), end - 8]:
        state = (
            state ^ rows[:, offset : offset + 8].view("<u8")[:, 0]
        ) * _HASH_MULTIPLIER_64
        state ^= state >> 29
    return state.view(np.int64)
