"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact Hamming distance search.

Two 64-bit fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` of their byte
positions. An inverted index from (position, byte) to fingerprints counts those matches per pair;
only pairs that reach the minimum are compared bit by bit.

A single index over the whole corpus would have posting lists 1/256 the size of the corpus. The
index is therefore sharded on several byte positions at once, using enough blocking masks (layouts)
that every pair within the distance shares a shard.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    struct,
)

from varve.llm.arrays import expand_group_indices, counts_to_offsets
from varve.llm.batches import Columns, map_batches, replace_column
from varve.llm.columns import DOCUMENT_KEY, document_key, pick_packed_row, packed
from varve.llm.tables import literal_table, join_lookup_table, store
from varve.llm.words import Words, xxh64
from varve.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_FINGERPRINT_BYTES = 8
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101
_FINGERPRINTS_PER_BATCH = 4096


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, its group's smallest id.

    Fingerprints are computed from the word shingles of the full text, with A to Z lowercased. A
    text with fewer words than a shingle counts as one shingle; null and blank texts have
    fingerprint 0 and are matched like any other. Every input row, including duplicates, produces
    one output row. A row with a null id can connect other rows but never supplies the group's id.
    Other columns are ignored.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group: the one with the smallest id."""
    is_first = struct(*DOCUMENT_KEY, "doc_id") == col("first")
    canonical_keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .where(is_first)
        .select(*DOCUMENT_KEY)
    )
    keyed_docs = docs.select(*document_key(), packed())
    distinct_docs = keyed_docs.groupBy(*DOCUMENT_KEY).agg(pick_packed_row())
    return distinct_docs.join(canonical_keys, list(DOCUMENT_KEY), "left_semi").select(
        "row.*"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Label each document with the ``first`` document of its group.

    Identical fingerprints are deduplicated before the search.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must hold at least one word")
    keyed_docs = docs.select(*document_key(), "doc_id", "text")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    hashed_docs = store(
        replace_column(keyed_docs, "text", fingerprint_fn, "fingerprint long"),
        "simhashes",
    )
    first_doc = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    fingerprints = store(
        hashed_docs.groupBy("fingerprint").agg(first_doc), "distinct-simhashes"
    )

    components = connected_components(
        find_similar_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = fingerprints.join(components, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    canonical_docs = store(
        with_roots.groupBy("root").agg(F.min("first").alias("first")), "group-firsts"
    )
    group_lookup = join_lookup_table(
        with_roots.drop("first"), canonical_docs, ["root"], "inner"
    ).drop("root")
    return join_lookup_table(
        hashed_docs, store(group_lookup, "simhash-groups"), ["fingerprint"], "inner"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = Words.of(texts, lower_case=True).single_spaced()
    word_counts = np.diff(words.firsts)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_idx, shingle_idx = expand_group_indices(shingle_counts)
    first_word = words.firsts[text_idx] + shingle_idx
    last_word = first_word + np.minimum(word_counts, shingle_words)[text_idx] - 1
    hashes = xxh64(words.data, words.starts[first_word], words.ends[last_word])
    is_set = (
        2 * _count_set_bits(hashes, counts_to_offsets(shingle_counts))
        > shingle_counts[:, None]
    )
    return {
        "fingerprint": np.packbits(is_set, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _count_set_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in the hashes between consecutive offsets.

    In a chunk of 255 hashes every count fits in a byte, so one 64-bit sum counts eight bits at once.
    """
    bounds = np.union1d(offsets, np.arange(0, len(hashes), 255))
    counts = np.zeros((len(bounds), 64), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> bit & _LOWEST_BIT_OF_EACH_BYTE, bounds[:-1])
        counts[1:, bit::8] = (
            sums.astype("<u8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
        )
    return np.diff(counts.cumsum(axis=0)[np.searchsorted(bounds, offsets)], axis=0)


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = 256
) -> DataFrame:
    """Find all pairs (``low``, ``high``) of distinct ``fingerprint`` values within ``max_distance``.

    A shard contains the fingerprints that match on the bits of its ``mask``. A shard larger than
    ``shard_size`` is split by widening the mask in ``max_distance + 1`` disjoint ways, so a similar
    pair still matches in at least one. Large clusters of near-duplicates therefore cause neither
    extra memory use nor missed pairs.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES - 1 or shard_size < 2**max_distance:
        raise ValueError(
            "the distance must be 0 to 6, and a shard must hold 2**distance or more"
        )
    spark = fingerprints.sparkSession
    shard_key = ["layout", "mask", "shared"]
    masked_bits = col("fingerprint").bitwiseAND(col("mask")).alias("shared")
    layouts = array(*(lit(mask).cast("long") for mask in _blocking_masks(max_distance)))
    entries = fingerprints.select("fingerprint", explode(layouts).alias("layout"))
    entries = entries.withColumn("mask", col("layout"))
    finalized_dfs = []
    while True:
        entries = entries.select("layout", "mask", masked_bits, "fingerprint")
        sizes = entries.groupBy(*shard_key).count()
        oversized = store(
            sizes.where(col("count") > shard_size).drop("count"), "crowded-shards"
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            break
        finalized_dfs.append(
            join_lookup_table(entries, oversized, shard_key, "left_anti")
        )
        splits = [
            (mask, wider)
            for mask in masks
            for wider in _widen_mask(mask, max_distance + 1)
        ]
        mask_lookup = broadcast(literal_table(spark, "mask long, wider long", splits))
        split_entries = join_lookup_table(
            entries, oversized, shard_key, "left_semi"
        ).join(mask_lookup, "mask")
        entries = store(split_entries.withColumn("mask", col("wider")), "split-shards")

    shards = (
        reduce(DataFrame.unionByName, finalized_dfs, entries)
        .repartition(*shard_key)
        .groupBy(*shard_key)
    )
    candidates = shards.agg(collect_list("fingerprint").alias("held")).where(
        size("held") > 1
    )
    search_fn = partial(_search_shards, max_distance=max_distance)
    return map_batches(
        candidates,
        search_fn,
        "low long, high long",
        sized_by="held",
        size=_FINGERPRINTS_PER_BATCH,
    ).distinct()


def _signed_mask(bits: np.ndarray) -> int:
    return int(np.bitwise_or.reduce(np.int64(1) << bits))


def _blocking_masks(max_distance: int) -> list[int]:
    """Build whole-byte masks. A similar pair matches in two of ``max_distance + 2`` byte groups."""
    groups = np.array_split(
        np.arange(64).reshape(_FINGERPRINT_BYTES, 8), max_distance + 2
    )
    max_bytes = _FINGERPRINT_BYTES - max_distance - 1
    mask_bits = (np.concatenate(pair)[:max_bytes] for pair in combinations(groups, 2))
    return sorted({_signed_mask(bits.ravel()) for bits in mask_bits})


def _widen_mask(mask: int, num_splits: int) -> list[int]:
    unset_bits = np.array([bit for bit in range(64) if not mask >> bit & 1])
    return [mask | _signed_mask(unset_bits[i::num_splits]) for i in range(num_splits)]


def _search_shards(shards: pa.RecordBatch, max_distance: int) -> Iterator[Columns]:
    """Find the similar pairs in each shard using an inverted index.

    Only bytes outside the shard's layout are indexed; those inside it already count as matches.
    """
    fingerprints = shards["held"].flatten().to_numpy()
    shard_idx, _ = expand_group_indices(shards["held"].value_lengths().to_numpy())
    in_layout = _as_bytes(shards["layout"].to_numpy())[shard_idx] > 0
    row_idx, byte_idx = np.nonzero(~in_layout)
    terms = (shard_idx[row_idx] * _FINGERPRINT_BYTES + byte_idx) * 256 + _as_bytes(
        fingerprints
    )[row_idx, byte_idx]
    postings = row_idx[np.argsort(terms, kind="stable")]

    _, list_positions = expand_group_indices(np.unique(terms, return_counts=True)[1])
    posting_idx, lag = expand_group_indices(list_positions)
    pair_keys = (
        postings[posting_idx] * len(fingerprints) + postings[posting_idx - lag - 1]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(pairs, len(fingerprints))
    is_candidate = (
        match_counts + in_layout.sum(axis=1)[left] >= _FINGERPRINT_BYTES - max_distance
    )

    left = fingerprints[left[is_candidate]]
    right = fingerprints[right[is_candidate]]
    is_similar = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    yield {
        "low": np.minimum(left, right)[is_similar],
        "high": np.maximum(left, right)[is_similar],
    }


def _as_bytes(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
