"""Exact substring deduplication with suffix arrays: remove text found in an earlier document.

Tasks parse their documents into prefix-free phrases and partition the phrases into shards by
trigger. Each shard combines the suffix arrays of its dictionary and of its part of the parse, in
which suffixes with a common prefix are adjacent. Hashes are only used for partitioning: matches
are determined by comparing bytes, so the result is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from varve.llm.arrays import to_byte_buffer, factorize, min_per_group, counts_to_offsets
from varve.llm.batches import MEGABYTE, Columns, lean_memory, map_batches
from varve.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    let,
    packed,
    text_or_empty,
    unpack_columns,
)
from varve.llm.prefix_free import LOCATION_DTYPE, PrefixFreeParser, Phrases
from varve.llm.tables import store
from varve.session import get_shuffle_partitions

MIN_LENGTH = 50

# A trigger outside the top million accounts for less than a millionth of the phrases.
_MAX_HOT_TRIGGERS = 1_000_000
_SAMPLES_PER_HOT_TRIGGER = 30
_BLOCK_SCHEMA = "shard int, settled boolean, places binary, contexts binary"
_DUPLICATE_RANGE_SCHEMA = "doc_order long, text_hash long, start int, end int"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    whole_characters: bool = False,
    passes: int = 2,
    shard_phrases: int = 300_000,
) -> DataFrame:
    """Return ``docs`` with the byte ``spans`` to remove from each ``text`` and the ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs in a
    document with a smaller ``doc_id``. Spans are maximal and ascending, and ``end`` is exclusive.
    With ``whole_characters``, partially covered characters are preserved so ``kept`` is valid text.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. All rows and columns are returned; existing ``spans`` and ``kept``
    columns are replaced.

    The phrases take about three times the size of the text. They are shuffled in ``passes`` equal
    parts, one at a time, and each task holds about ``shard_phrases`` of them.
    """
    if passes < 1 or shard_phrases < 1:
        raise ValueError("there must be at least one pass, and one phrase per shard")
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    sharding = _plan_shards(texts, PrefixFreeParser(min_length), passes, shard_phrases)
    range_dfs = [
        store(_find_duplicate_ranges(texts, sharding, turn), "repeats")
        for turn in range(passes)
    ]
    spans_df = store(_merge_ranges(reduce(DataFrame.union, range_dfs)), "spans")

    keyed_df = docs.select(*document_key(), packed())
    text = coalesce("row.text", lit("")).cast("binary")
    spans = coalesce("spans", array())
    annotated_df = keyed_df.join(spans_df, list(DOCUMENT_KEY), "left").select(
        "row",
        (_align_to_char_boundaries(text, spans) if whole_characters else spans).alias(
            "spans"
        ),
    )
    remaining_bytes = _remove_spans(text, col("spans")).alias("kept")
    return annotated_df.select(
        *unpack_columns(docs.drop("spans", "kept").columns), "spans", remaining_bytes
    )


@dataclass(frozen=True)
class _ShardPlan:
    """Assigns each phrase to one of the ``shards`` and one of the ``passes``."""

    parser: PrefixFreeParser
    passes: int
    shards: int
    shard_phrases: int
    hot_triggers: np.ndarray

    def due(self, phrases: Phrases, turn: int) -> Iterator[tuple[Phrases, np.ndarray]]:
        """Yield the phrases and shard ids for pass ``turn``, splitting hot triggers by suffix."""
        keys = self.parser.trigger_hashes(phrases)
        is_hot = np.isin(keys, self.hot_triggers)
        rows = np.flatnonzero((keys % self.passes == turn) & ~is_hot)
        yield phrases.take(rows), keys[rows] // self.passes % self.shards

        hot_rows = np.flatnonzero(is_hot)
        chunk_size = len(phrases) // self.parser.max_lead + 1
        for offset in range(0, len(hot_rows), chunk_size):
            suffixes = self.parser.one_per_suffix(
                phrases.take(hot_rows[offset : offset + chunk_size])
            )
            keys = self.parser.context_hashes(suffixes)
            rows = np.flatnonzero(keys % self.passes == turn)
            yield suffixes.take(rows), keys[rows] // self.passes % self.shards


def _plan_shards(
    texts: DataFrame, parser: PrefixFreeParser, passes: int, shard_phrases: int
) -> _ShardPlan:
    """Choose the shard count and sample for hot triggers with enough contexts to fill a shard."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    phrases_per_pass = 2 * text_bytes / parser.hashes_per_trigger / passes
    num_shards = max(
        math.ceil(phrases_per_pass / shard_phrases),
        get_shuffle_partitions(texts.sparkSession),
    )
    hot_threshold = max(phrases_per_pass / num_shards / 2, min(shard_phrases, 1000))
    fraction = min(1.0, _SAMPLES_PER_HOT_TRIGGER / hot_threshold)

    def hash_phrases(batch: pa.RecordBatch) -> Iterator[Columns]:
        for phrases in _parse_phrases(parser, batch):
            yield {
                "trigger": parser.trigger_hashes(phrases),
                "row": parser.context_hashes(phrases),
            }

    sample_df = map_batches(
        texts.sample(fraction, seed=0), hash_phrases, "trigger long, row long"
    )
    frequent_df = (
        sample_df.distinct()
        .groupBy("trigger")
        .count()
        .where(col("count") >= hot_threshold * fraction)
    )
    hot_triggers = (
        frequent_df.orderBy(desc("count")).limit(_MAX_HOT_TRIGGERS).toArrow()["trigger"]
    )
    return _ShardPlan(
        parser, passes, num_shards, shard_phrases, hot_triggers.to_numpy()
    )


def _parse_phrases(
    parser: PrefixFreeParser, batch: pa.RecordBatch
) -> Iterator[Phrases]:
    documents = np.zeros(len(batch), LOCATION_DTYPE)
    for name in DOCUMENT_KEY:
        documents[name] = batch[name].to_numpy()
    return parser.parse(*to_byte_buffer(batch["text"]), documents)


def _find_duplicate_ranges(
    texts: DataFrame, sharding: _ShardPlan, turn: int
) -> DataFrame:
    """Return the duplicate byte ranges found in pass ``turn``. Ranges may overlap."""

    def search_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with lean_memory():
            yield from _search_shard(blocks, sharding)

    partition_fn = partial(_partition_batch, sharding=sharding, turn=turn)
    blocks_df = map_batches(texts, partition_fn, _BLOCK_SCHEMA, size=2 * MEGABYTE)
    return blocks_df.repartitionById(sharding.shards, "shard").mapInArrow(
        search_partition, _DUPLICATE_RANGE_SCHEMA
    )


def _partition_batch(
    batch: pa.RecordBatch, sharding: _ShardPlan, turn: int
) -> Iterator[Columns]:
    """Partition a batch's phrases into compressed blocks by shard.

    Duplicates found within the batch are marked ``settled`` and can be sent to any shard.
    """
    for parsed in _parse_phrases(sharding.parser, batch):
        for phrases, shard_ids in sharding.due(parsed, turn):
            is_duplicate = _is_duplicate_phrase(phrases, sharding.parser)
            shard_ids[is_duplicate] = phrases.places["doc_order"][:1] % sharding.shards
            block_ids = 2 * shard_ids + is_duplicate
            sorted_phrases = phrases.take(np.argsort(block_ids, kind="stable"))
            unique_block_ids, block_sizes = np.unique(block_ids, return_counts=True)
            offsets = counts_to_offsets(block_sizes)
            yield {
                "shard": unique_block_ids // 2,
                "settled": unique_block_ids % 2 == 1,
                "places": _compress_blocks(sorted_phrases.places, offsets),
                "contexts": _compress_blocks(sorted_phrases.contexts, offsets),
            }


def _compress_blocks(rows: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(rows[start:end].tobytes())
        for start, end in zip(offsets, offsets[1:])
    ]


def _search_shard(
    blocks: Iterator[pa.RecordBatch], sharding: _ShardPlan
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate byte ranges in one shard.

    Phrases are deduplicated as blocks arrive, so heavily duplicated text cannot exhaust memory.
    """
    parser = sharding.parser
    decompress = zstandard.ZstdDecompressor().decompress
    buffer = []
    remaining_capacity = 2 * sharding.shard_phrases
    for block in (block for batch in blocks for block in batch.to_pylist()):
        contexts = np.frombuffer(decompress(block["contexts"]), np.uint8).reshape(
            -1, parser.row_bytes
        )
        phrases = Phrases(
            np.frombuffer(decompress(block["places"]), LOCATION_DTYPE), contexts
        )
        if block["settled"]:
            yield _to_byte_ranges(phrases, parser)
            continue
        buffer.append(phrases)
        remaining_capacity -= len(phrases)
        if remaining_capacity < 0:
            duplicates, originals = _split_duplicates(Phrases.joined(buffer), parser)
            buffer = [originals]
            remaining_capacity = max(sharding.shard_phrases, len(originals))
            yield _to_byte_ranges(duplicates, parser)
    if buffer:
        phrases = Phrases.joined(buffer)
        buffer.clear()
        duplicates, originals = _split_duplicates(
            phrases.where(_has_shared_trigger(phrases, parser)), parser
        )
        yield _to_byte_ranges(duplicates, parser)
        candidates = originals.where(_has_shared_trigger(originals, parser))
        num_chunks = math.ceil(
            len(candidates) * parser.max_lead / sharding.shard_phrases / 2
        )
        chunk_ids = factorize(parser.trigger_hashes(candidates)) % max(num_chunks, 1)
        for chunk_id in np.unique(chunk_ids):
            yield _find_duplicate_suffixes(
                candidates.where(chunk_ids == chunk_id), parser
            )


def _has_shared_trigger(phrases: Phrases, parser: PrefixFreeParser) -> np.ndarray:
    """Flag entries whose trigger also occurs in another document. Only these can have a match."""
    trigger_ids = factorize(parser.trigger_hashes(phrases))
    doc_order = phrases.places["doc_order"]
    is_shared = np.zeros(len(phrases), bool)
    is_shared[trigger_ids[doc_order > min_per_group(trigger_ids, doc_order)]] = True
    return is_shared[trigger_ids]


def _is_duplicate_phrase(phrases: Phrases, parser: PrefixFreeParser) -> np.ndarray:
    """Flag phrases that occur in an earlier document followed by the same text."""
    rows = np.flatnonzero(_has_shared_trigger(phrases, parser))
    candidates = phrases.take(rows)
    is_duplicate = np.zeros(len(phrases), bool)
    doc_order = candidates.places["doc_order"]
    is_duplicate[rows] = doc_order > min_per_group(
        factorize(candidates.contexts), doc_order
    )
    return is_duplicate


def _split_duplicates(
    phrases: Phrases, parser: PrefixFreeParser
) -> tuple[Phrases, Phrases]:
    is_duplicate = _is_duplicate_phrase(phrases, parser)
    return phrases.where(is_duplicate), phrases.where(~is_duplicate)


def _find_duplicate_suffixes(
    phrases: Phrases, parser: PrefixFreeParser
) -> pa.RecordBatch:
    """Return the byte ranges of suffixes that also occur in an earlier document.

    An entry's suffixes all overlap at its trigger, so its duplicates cover a single range.
    """
    entry_ids, leads, equals_previous = parser.suffix_array(phrases)
    doc_order = phrases.places["doc_order"][entry_ids]
    is_duplicate = doc_order > min_per_group(np.cumsum(~equals_previous) - 1, doc_order)
    max_leads = np.full(len(phrases), -1)
    min_leads = np.full(len(phrases), parser.max_lead)
    np.maximum.at(max_leads, entry_ids[is_duplicate], leads[is_duplicate])
    np.minimum.at(min_leads, entry_ids[is_duplicate], leads[is_duplicate])
    has_duplicate = max_leads >= 0
    return _to_byte_ranges(
        phrases.where(has_duplicate),
        parser,
        (max_leads[has_duplicate], min_leads[has_duplicate]),
    )


def _to_byte_ranges(
    phrases: Phrases,
    parser: PrefixFreeParser,
    leads: tuple[np.ndarray, np.ndarray] | None = None,
) -> pa.RecordBatch:
    """Return the byte range covered by each entry's suffixes, optionally bounded by ``leads``."""
    max_leads, min_leads = leads or (phrases.longest_lead, phrases.shortest_lead)
    position = phrases.places["position"]
    return pa.record_batch(
        {
            **{name: phrases.places[name].copy() for name in DOCUMENT_KEY},
            "start": (position - max_leads).astype(np.int32),
            "end": (position - min_leads + parser.depth).astype(np.int32),
        }
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into maximal ``spans``.

    Starts and ends are sorted separately, and only those next to a gap are kept.
    """
    starts, ends = col("starts"), col("ends")
    boundaries_df = (
        ranges_df.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *(
                sort_array(collect_list(edge)).alias(f"{edge}s")
                for edge in ("start", "end")
            )
        )
    )
    span_starts = F.filter(
        starts, lambda start, i: start > coalesce(get(ends, i - 1), lit(-1))
    )
    span_ends = F.filter(
        ends, lambda end, i: end < coalesce(get(starts, i + 1), end + 1)
    )
    return boundaries_df.select(
        *DOCUMENT_KEY, zip_with(span_starts, span_ends, _span).alias("spans")
    )


def _align_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Shrink each span to character boundaries by skipping up to three UTF-8 continuation bytes."""

    def align_offset(data: Column, offset: Column, direction: int) -> Column:
        def step(position: Column, _: Column) -> Column:
            is_continuation = substring(data, position + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            return when(is_continuation, position + direction).otherwise(position)

        return aggregate(array_repeat(lit(0), 3), offset, step)

    def align_spans(data: Column) -> Column:
        return transform(
            spans,
            lambda s: _span(
                align_offset(data, s.start, 1), align_offset(data, s.end, -1)
            ),
        )

    return let(text, align_spans)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside all spans. Casts to and from string preserve bytes."""

    def extract_gaps(data: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(data)),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(let(text, extract_gaps), "").cast("binary")
