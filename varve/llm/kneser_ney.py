"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) over words.

An n-gram of two or more words shares its second-to-last word with its suffix and with all n-grams
that have the same state (context). That word is therefore used to partition the n-grams into
*slices*, which are counted and weighted sequentially so that only one slice's shuffle files are on
disk at a time. Slices share only the discounts and the unigram probabilities.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from varve.llm.batches import MEGABYTE, Columns, map_batches
from varve.llm.gram_weights import (
    BANDS_PER_DOUBLING,
    HIGHEST_BAND,
    LOWEST_BAND,
    GramWeights,
    entry_dtype,
    map_packed,
    storing_weights,
)
from varve.llm.ngrams import (
    END,
    RESERVED_SYMBOL,
    START_SYMBOL,
    Tokens,
    hash_grams,
    sum_gram_weights,
)
from varve.llm.shards import (
    PACKED_SCHEMA,
    group_by_shard,
    shard_by_key,
    distinct,
    make_records,
    unsigned_mod,
    get_shard_count,
    unpack,
)
from varve.llm.tables import stored_meanwhile

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Floor on the expected count, for n-grams whose only evidence is their own single occurrence.
_MIN_EXPECTED_COUNT = 1e-6
_SHARDS_PER_SLICE, _MAX_SLICES = 2, 12
# Words are hashed into this many buckets, which are then assigned to slices.
_NUM_BUCKETS = 256
# An n-gram count record is about this many times the record size assumed when sizing shards.
_RECORDS_PER_GRAM = 4
# The model keeps singleton n-grams, so many lookups fall through to its shards.
_MAX_PASSES = 7

_ENTRY_DTYPE = entry_dtype("weight")
_PROBABILITY_DTYPE = np.dtype([("gram", "i8"), ("probability", "f8")])
# Rows hold either model entries or the probabilities that higher-order n-grams back off to.
_WEIGHTED_SCHEMA = f"{PACKED_SCHEMA}, is_entry boolean"
# Rows hold either n-gram counts or, when the shard is null, counts of counts.
_SUMMED_SCHEMA = f"{PACKED_SCHEMA}, length long, seen long, kinds long, total long"


@dataclass(frozen=True)
class KneserNey:
    """A trained model, stored as log10 terms that sum to a text's log10 probability.

    Every token contributes ``unknown_word``. Each n-gram in ``weights`` adds its gain over backing
    off, plus its backoff weight for the next token. No n-gram leads to the start-of-text state, so
    that state's backoff weight is assigned to the end token.
    """

    order: int
    weights: GramWeights
    unknown_word: float

    @classmethod
    def train(cls, docs: DataFrame, order: int = 3) -> "KneserNey":
        """Train on the ``text`` column of ``docs``, preserving case and punctuation."""
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        with storing_weights(spark, _ENTRY_DTYPE) as add_entries, ExitStack() as stack:
            unigrams, slices, num_shards = _adjusted_counts(docs, order, stack)
            histograms = _tallies(
                [
                    unigrams,
                    *(level for count_slice in slices for level in count_slice.levels),
                ],
                order,
            )
            num_grams = sum(row.kinds for histogram in histograms for row in histogram)
            counts_of_counts = (
                {row.seen: row.kinds for row in histogram if row.seen <= 4}
                for histogram in histograms
            )
            smoothing = _Smoothing(
                [*map(_estimate_discounts, counts_of_counts)],
                num_shards,
                get_shard_count(spark, num_grams),
            )

            unknown_prob = _unknown_word_probability(
                histograms[0], smoothing.discounts[0]
            )
            unigrams = smoothing.words(
                unigrams, sum(row.total for row in histograms[0]), unknown_prob
            )
            unigrams = stack.enter_context(stored_meanwhile(unigrams))
            weights = add_entries(unigrams.where("is_entry"), smoothing.entry_shards)
            for count_slice in slices:
                with count_slice.tables:
                    weights = add_entries(
                        _build_slice_entries(count_slice, unigrams, smoothing),
                        smoothing.entry_shards,
                    )
        return cls(order, weights, math.log10(unknown_prob))

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``text_hash``, ``n_tokens`` (including END) and ``perplexity``."""
        gram_keys_fn = partial(_iter_gram_keys, order=self.order)
        weight_sums = sum_gram_weights(
            docs, self.weights, _tokenize_for_scoring, gram_keys_fn, _MAX_PASSES
        )
        mean_log_prob = self.unknown_word + col("weight") / col("n_tokens")
        return weight_sums.withColumn("perplexity", F.pow(10.0, -mean_log_prob)).drop(
            "weight"
        )


def _tokenize_for_scoring(texts: pa.Array) -> Tokens:
    """Tokenize ``texts``, treating a word identical to the previous two as unknown.

    Otherwise a text could reach a low perplexity by repeating common words.
    """
    symbols, offsets = Tokens.of(texts, lower_case=False)
    is_repeat = np.zeros(len(symbols), bool)
    is_repeat[2:] = (symbols[2:] == symbols[1:-1]) & (symbols[2:] == symbols[:-2])
    is_repeat[offsets[1:] - 1] = False
    symbols[is_repeat] = RESERVED_SYMBOL
    return Tokens(symbols, offsets)


def _iter_gram_keys(
    tokens: Tokens, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    text_indices = tokens.text_numbers()
    return (
        (text_indices, state ^ tokens.symbols) for state in tokens.states(order - 1)
    )


@dataclass(frozen=True)
class _CountSlice:
    """N-gram counts for orders 2 and up, sharded by state. Closing ``tables`` deletes them."""

    levels: list[DataFrame]
    tables: ExitStack


def _gram_count_dtype(length: int) -> np.dtype:
    """Return the n-gram count dtype. It stores words, which compress far better than hash keys."""
    return np.dtype([("words", "u8", (length,)), ("adjusted", "i8"), ("count", "i8")])


def _state_stats_dtype(length: int) -> np.dtype:
    """Extend the count dtype with state statistics. ``stands_for`` flags one n-gram per state."""
    state_fields = [("total", "i8"), ("backoff", "f8"), ("stands_for", "?")]
    return np.dtype([*_gram_count_dtype(length).descr, *state_fields])


def _adjusted_counts(
    docs: DataFrame, order: int, stack: ExitStack
) -> tuple[DataFrame, list[_CountSlice], int]:
    """Return the unigram counts, the higher-order count slices and the number of shards in each.

    Below the highest order, ``adjusted`` is the continuation count (distinct preceding words).
    """
    spark, slices = docs.sparkSession, []
    with stored_meanwhile(_encode_documents(docs, order)) as texts:
        bucket_sizes = dict(
            texts.select(posexplode("loads")).groupBy("pos").sum("col").collect()
        )
        num_tokens = sum(bucket_sizes.values())
        num_slices = min(
            get_shard_count(spark, num_tokens) // _SHARDS_PER_SLICE + 1, _MAX_SLICES
        )
        num_shards = get_shard_count(
            spark, _RECORDS_PER_GRAM * num_tokens // num_slices
        )
        partial_unigrams = []
        for bucket_mask in _balance_buckets(bucket_sizes, num_slices):
            count_slice = _CountSlice([], stack.enter_context(ExitStack()))
            partial_counts = _partial_gram_counts(texts, order, bucket_mask, num_shards)
            for length in range(order, 1, -1):
                level = count_slice.tables.enter_context(
                    stored_meanwhile(
                        _merge_partial_counts(partial_counts, length, num_shards)
                    )
                )
                count_slice.levels.insert(0, level)
                partial_counts = _partial_suffix_counts(level, length, num_shards)
            partial_unigrams.append(partial_counts)
            if count_slice.levels:
                slices.append(count_slice)
        unigrams = _merge_partial_counts(
            reduce(DataFrame.union, partial_unigrams), 1, num_shards
        )
        return stack.enter_context(stored_meanwhile(unigrams)), slices, num_shards


def _encode_documents(docs: DataFrame, order: int) -> DataFrame:
    """Tokenize and dictionary-encode the texts once, for reuse by all slices.

    Each batch becomes one row: its vocabulary (``symbols``), token IDs and token count per bucket.
    """

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        symbols, offsets = Tokens.of(batch["text"], lower_case=False)
        padded = np.insert(symbols, np.repeat(offsets[:-1], order - 1), START_SYMBOL)
        token_ids, unique_indices = distinct(padded)
        yield {
            "loads": [np.bincount(unsigned_mod(symbols, _NUM_BUCKETS))],
            "symbols": [padded[unique_indices].tobytes()],
            "records": [
                token_ids.astype(np.min_scalar_type(len(unique_indices))).tobytes()
            ],
        }

    schema = "loads array<long>, symbols binary, records binary"
    return map_batches(docs.select("text"), encode_batch, schema, size=2 * MEGABYTE)


def _balance_buckets(
    bucket_sizes: Mapping[int, int], num_slices: int
) -> list[np.ndarray]:
    """Return a bucket mask per slice, balancing token counts to limit skew from common words."""
    bucket_to_slice = np.zeros(_NUM_BUCKETS, np.int64)
    slice_sizes = np.zeros(num_slices, np.int64)
    for bucket in sorted(
        bucket_sizes, key=lambda bucket: (-bucket_sizes[bucket], bucket)
    ):
        bucket_to_slice[bucket] = slice_sizes.argmin()
        slice_sizes[bucket_to_slice[bucket]] += bucket_sizes[bucket]
    return [bucket_to_slice == slice_id for slice_id in range(num_slices)]


def _partial_gram_counts(
    texts: DataFrame, order: int, bucket_mask: np.ndarray, num_shards: int
) -> DataFrame:
    """Compute partial counts of the highest-order n-grams in one slice."""

    def count_grams(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in batch.to_pylist():
            symbols = np.frombuffer(row["symbols"], np.uint64)
            token_ids = np.frombuffer(row["records"], np.min_scalar_type(len(symbols)))
            grams = np.lib.stride_tricks.sliding_window_view(token_ids, order)
            in_slice = bucket_mask[unsigned_mod(symbols, _NUM_BUCKETS)].take(
                grams[:, max(order - 2, 0)]
            )
            words = symbols.take(grams[np.flatnonzero(in_slice)])
            yield _shard_by_gram(
                _sum_counts_by_gram(
                    words.compress(words[:, -1] != START_SYMBOL, axis=0)
                ),
                num_shards,
            )

    return map_packed(texts, count_grams, PACKED_SCHEMA)


def _select_count_records(level: DataFrame) -> DataFrame:
    return level.where("shard IS NOT NULL").select("shard", "records")


def _partial_suffix_counts(level: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Compute partial counts for the next lower order by dropping each n-gram's first word."""

    def count_suffixes(batch: pa.RecordBatch) -> Iterator[Columns]:
        grams = unpack(batch, _gram_count_dtype(length))
        yield _shard_by_gram(
            _sum_counts_by_gram(grams["words"][:, 1:], count=grams["count"]), num_shards
        )

    return map_packed(_select_count_records(level), count_suffixes, PACKED_SCHEMA)


def _merge_partial_counts(
    partial_counts: DataFrame, length: int, num_shards: int
) -> DataFrame:
    """Sum partial counts and reshard by state. Unigrams share one state, so stay sharded by word."""

    def merge_shard(shard: pa.Table) -> pa.Table:
        records = unpack(shard, _gram_count_dtype(length))
        grams = _sum_counts_by_gram(
            records["words"], records["adjusted"], records["count"]
        )
        sharded = shard_by_key(
            grams, hash_grams(grams["words"][:, : max(length - 1, 1)]), num_shards
        )
        tables = pa.table(sharded), pa.table(
            _counts_of_counts(grams["adjusted"], length)
        )
        return pa.concat_tables(tables, promote_options="default")

    return group_by_shard(partial_counts, num_shards).applyInArrow(
        merge_shard, _SUMMED_SCHEMA
    )


def _sum_counts_by_gram(
    words: np.ndarray,
    adjusted: np.ndarray | None = None,
    count: np.ndarray | None = None,
) -> np.ndarray:
    """Return the distinct n-grams with their summed counts. Omitted counts default to 1 per row."""
    gram_ids, unique_indices = distinct(hash_grams(words))
    sums = np.bincount(gram_ids, adjusted), np.bincount(gram_ids, count)
    return make_records(_gram_count_dtype(words.shape[1]), words[unique_indices], *sums)


def _shard_by_gram(grams: np.ndarray, num_shards: int) -> Columns:
    return shard_by_key(grams, hash_grams(grams["words"]), num_shards)


def _counts_of_counts(adjusted: np.ndarray, length: int) -> Columns:
    num_grams, totals = (
        np.bincount(np.minimum(adjusted, 5), weights) for weights in (None, adjusted)
    )
    bins = np.flatnonzero(num_grams)
    sums = {"kinds": num_grams[bins], "total": totals[bins].astype(np.int64)}
    return {"length": np.full(len(bins), length), "seen": bins, **sums}


def _tallies(levels: Sequence[DataFrame], order: int) -> list[list[Row]]:
    """Collect a histogram of adjusted counts for each order, with ``seen`` bins 1 to 4 and 5+."""
    partial_histograms = reduce(DataFrame.union, levels).where("shard IS NULL")
    partial_histograms = partial_histograms.coalesce(
        partial_histograms.sparkSession.sparkContext.defaultParallelism
    )
    sums = (F.sum(name).alias(name) for name in ("kinds", "total"))
    rows = partial_histograms.groupBy("length", "seen").agg(*sums).collect()
    return [sorted(row for row in rows if row.length == n) for n in range(1, order + 1)]


def _estimate_discounts(seen: Mapping[int, int]) -> list[float]:
    """Estimate one order's three discounts from the number of n-grams ``seen`` 1 to 4 times."""
    if len(seen) == 4:
        base = seen[1] / (seen[1] + 2 * seen[2])
        estimates = [k - (k + 1) * base * seen[k + 1] / seen[k] for k in (1, 2, 3)]
        if min(estimates) > 0:
            return estimates
    return list(_FALLBACK_DISCOUNTS)


def _unknown_word_probability(
    histogram: Sequence[Row], discounts: Sequence[float]
) -> float:
    """Divide the discounted unigram mass evenly over the vocabulary plus one unknown word."""
    if not histogram:
        return 1.0
    discounted_mass = sum(
        row.kinds * discounts[min(row.seen, 3) - 1] for row in histogram
    )
    return (
        discounted_mass
        / sum(row.total for row in histogram)
        / (sum(row.kinds for row in histogram) + 1)
    )


@dataclass(frozen=True)
class _Smoothing:
    """Converts counts in ``shards`` to entries in ``entry_shards`` using per-order ``discounts``."""

    discounts: list[list[float]]
    shards: int
    entry_shards: int

    def words(self, counts: DataFrame, total: int, unknown_prob: float) -> DataFrame:
        """Compute the model entries and probabilities for unigrams."""

        def compute_weights(batch: pa.RecordBatch) -> Iterator[Columns]:
            return self._interpolate(
                unpack(batch, _gram_count_dtype(1)), total, unknown_prob
            )

        return map_packed(
            _select_count_records(counts), compute_weights, _WEIGHTED_SCHEMA
        )

    def level(
        self, counts: DataFrame, length: int, lower_order_probs: DataFrame
    ) -> DataFrame:
        """Smooth one order: aggregate by state, then join lower-order probabilities on suffix."""

        def add_state_stats(shard: pa.Table) -> pa.Table:
            records = unpack(shard, _gram_count_dtype(length))
            state_ids, unique_indices = distinct(hash_grams(records["words"][:, :-1]))
            totals = np.bincount(state_ids, records["adjusted"])
            capped_counts = np.minimum(records["adjusted"], 3)
            ratios = (
                np.bincount(state_ids, capped_counts == n) / totals for n in (1, 2, 3)
            )
            backoff = sum(map(np.multiply, ratios, self.discounts[length - 1]))
            state_stats = (
                totals[state_ids],
                backoff[state_ids],
                unique_indices[state_ids] == np.arange(len(records)),
            )
            grams = make_records(
                _state_stats_dtype(length),
                *(records[n] for n in records.dtype.names),
                *state_stats,
            )
            return pa.table(
                shard_by_key(grams, hash_grams(records["words"][:, 1:]), self.shards)
            )

        def compute_weights(shard: pa.Table, suffix_shard: pa.Table) -> pa.Table:
            grams = unpack(shard, _state_stats_dtype(length))
            suffixes = unpack(suffix_shard, _PROBABILITY_DTYPE)
            suffix_indices = pd.Index(suffixes["gram"].copy()).get_indexer(
                hash_grams(grams["words"][:, 1:])
            )
            backoff_prob = grams["backoff"] * suffixes["probability"][suffix_indices]
            batches = [
                *self._interpolate(grams, grams["total"], backoff_prob),
                self._backoffs(grams),
            ]
            return pa.concat_tables(map(pa.table, batches))

        grams = group_by_shard(_select_count_records(counts), self.shards).applyInArrow(
            add_state_stats, PACKED_SCHEMA
        )
        cogrouped = group_by_shard(grams, self.shards).cogroup(
            group_by_shard(lower_order_probs, self.shards)
        )
        return cogrouped.applyInArrow(compute_weights, _WEIGHTED_SCHEMA)

    def _interpolate(
        self,
        grams: np.ndarray,
        total: np.ndarray | int,
        backoff_prob: np.ndarray | float,
    ) -> Iterator[Columns]:
        """Compute each n-gram's interpolated probability and its gain over backoff alone.

        The gain includes the default backoff weight of the next state. The band is based on the
        leave-one-out expected count in a new corpus of the same size. Most n-grams are singletons,
        and this estimate determines which of them are worth broadcasting.
        """
        words = grams["words"]
        adjusted = grams["adjusted"]
        keys, length = hash_grams(words), words.shape[1]
        discount = np.array(self.discounts[length - 1])[np.minimum(adjusted, 3) - 1]
        probability = (adjusted - discount) / total + backoff_prob
        gain = probability / backoff_prob
        if length < len(self.discounts):
            gain[words[:, -1] != END] *= self._usual_backoff(length + 1)
            yield _rows(
                make_records(_PROBABILITY_DTYPE, keys, probability), self.shards
            )
        expected_count = np.maximum(
            grams["count"] - 1 + (total - 1) * backoff_prob, _MIN_EXPECTED_COUNT
        )
        band = np.minimum(
            np.floor(BANDS_PER_DOUBLING * np.log2(expected_count)), HIGHEST_BAND
        )
        yield _rows(
            make_records(_ENTRY_DTYPE, keys, band, np.log10(gain)), self.entry_shards
        )

    def _backoffs(self, grams: np.ndarray) -> Columns:
        """Build correction entries for states whose backoff weight differs from the default."""
        states = grams.compress(grams["stands_for"])
        history = states["words"][:, :-1]
        default_backoff = self._usual_backoff(states["words"].shape[1])
        is_start = history[:, -1] == START_SYMBOL
        correction = np.log10(
            states["backoff"] / np.where(is_start, 1.0, default_backoff)
        )
        keys = np.where(is_start, END, hash_grams(history))
        band = np.full(len(states), LOWEST_BAND)
        entries = make_records(_ENTRY_DTYPE, keys, band, correction)
        return _rows(entries.compress(correction != 0), self.entry_shards)

    def _usual_backoff(self, length: int) -> float:
        """Return the default backoff weight, for the common case of a state with only singletons."""
        return self.discounts[length - 1][0]


def _build_slice_entries(
    count_slice: _CountSlice, unigrams: DataFrame, smoothing: _Smoothing
) -> DataFrame:
    """Build the model entries for one slice. Its bigrams back off to the weighted ``unigrams``."""
    levels = [unigrams]
    for length, counts in enumerate(count_slice.levels, start=2):
        level = smoothing.level(counts, length, levels[-1].where("NOT is_entry"))
        levels.append(count_slice.tables.enter_context(stored_meanwhile(level)))
    return reduce(DataFrame.union, levels[1:]).where("is_entry")


def _rows(records: np.ndarray, num_shards: int) -> Columns:
    sharded = shard_by_key(records, records["gram"], num_shards)
    return {
        **sharded,
        "is_entry": np.full(len(sharded["shard"]), records.dtype == _ENTRY_DTYPE),
    }
