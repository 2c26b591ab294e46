"""N-gram keys and the sharded join that language models use to score a corpus.

A *symbol* is the 64-bit hash of a word, a *state* is the key of the preceding symbols, and their
XOR is the key of the n-gram (*gram*). Rotating the bits of an n-gram key gives the next state. The
empty state is 0.

Under a smoothed model, a text's log probability is a constant per token plus a weight for each of
its n-grams that is in the model. Scoring is therefore a join and a sum.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.llm.batches import Columns, map_batches, replace_column
from varve.llm.columns import packed, text_hash
from varve.llm.gram_weights import (
    HIGHEST_BAND,
    GramWeights,
    probe_bloom_filter,
    look_up_weights,
)
from varve.llm.shards import (
    PACKED_SCHEMA,
    group_by_shard,
    shard_by_key,
    distinct,
    make_records,
    source_row_indices,
    pack_record_runs,
    get_shard_count,
    num_partitions_for,
    unpack,
)
from varve.llm.tables import store
from varve.llm.words import Words, rotate_left

BROADCAST_GRAMS_SETTING = "spark.varve.broadcastGrams"
DEFAULT_BROADCAST_GRAMS = 1_000_000

# Sentinel symbols that represent no word: arbitrary constants taken from the hex digits of pi.
START_SYMBOL = 0x243F6A8885A308D3
END = 0x13198A2E03707344
RESERVED_SYMBOL = 0x082EFA98EC4E6C89

_ROTATION_BITS = 21

# A lookup request: the n-gram key and the index of its text within the batch.
_REQUEST_DTYPE = np.dtype([("gram", "i8"), ("place", "i4")])
_BATCH_SCHEMA = f"batch long, local binary, {PACKED_SCHEMA}"
_TEXT_BYTES_PER_TOKEN = 4
# A large corpus is scored in several passes, so only one pass's requests are on disk at a time.
_SHARDS_PER_PASS = 32
# Each model shard serves up to this many shards' worth of requests.
_REQUEST_SHARDS_PER_SHARD = 3


class Tokens(NamedTuple):
    """The ``symbols`` of a batch of ``END``-terminated texts, and each text's start offset."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool) -> "Tokens":
        """Tokenize on ASCII whitespace. A null or blank text produces only ``END``."""
        words = Words.of(texts, lower_case)
        symbols = np.insert(words.hashes(), words.firsts[1:], END)
        return cls(symbols, words.firsts + np.arange(len(words.firsts)))

    def states(self, max_depth: int) -> Iterator[np.ndarray]:
        """Yield the state before each token, for history lengths from 0 to ``max_depth``.

        Each text is left-padded with ``START_SYMBOL``.
        """
        state = np.zeros_like(self.symbols)
        start_state = np.zeros(1, np.uint64)
        yield state
        for _ in range(max_depth):
            start_state = rotate_left(start_state ^ START_SYMBOL, _ROTATION_BITS)
            state = np.roll(rotate_left(state ^ self.symbols, _ROTATION_BITS), 1)
            state[self.offsets[:-1]] = start_state
            yield state

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def hash_grams(words: np.ndarray) -> np.ndarray:
    """Return the n-gram key for each row of symbols, given in text order."""
    keys = np.zeros(len(words), np.uint64)
    for symbols in words.T:
        keys = rotate_left(keys, _ROTATION_BITS) ^ symbols
    return keys.view(np.int64)


def estimate_tokens(docs: DataFrame) -> int:
    """Estimate the total token count from the byte length of the texts."""
    return (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _TEXT_BYTES_PER_TOKEN


def gram_to_state(grams: np.ndarray) -> np.ndarray:
    """Convert each n-gram key to the state that has that n-gram as its history."""
    return rotate_left(grams.view(np.uint64), _ROTATION_BITS).view(np.int64)


def state_to_gram(states: np.ndarray) -> np.ndarray:
    """Convert each state to the n-gram key of its history."""
    return rotate_left(states.view(np.uint64), 64 - _ROTATION_BITS).view(np.int64)


# Maps a batch's tokens to the n-grams to look up, as pairs of arrays: text indices and keys.
GramExtractor = Callable[[Tokens], Iterable[tuple[np.ndarray, np.ndarray]]]


def sum_gram_weights(
    docs: DataFrame,
    model: GramWeights,
    tokenize: Callable[[pa.Array], Tokens],
    extract_grams: GramExtractor,
    max_passes: int = 2,
) -> DataFrame:
    """Replace each ``text`` with its ``text_hash``, ``n_tokens`` and summed n-gram weights.

    ``model`` can be any size. Its most frequent n-grams, up to ``spark.varve.broadcastGrams``, are
    broadcast and summed map-side, so no common word becomes a hot key. The rest are shuffled to the
    model's shards, after a Bloom filter drops most n-grams that are not in the model. The texts are
    split across up to ``max_passes`` passes: more passes use less disk, but each reads the model.
    """
    spark = docs.sparkSession
    weight_cols = model.names
    sizes = model.band_sizes()
    limit = int(spark.conf.get(BROADCAST_GRAMS_SETTING, str(DEFAULT_BROADCAST_GRAMS)))
    broadcast_bands = [
        b for b in sizes if sum(n for band, n in sizes.items() if band >= b) <= limit
    ]
    broadcast_lookup = spark.sparkContext.broadcast(
        (
            model.from_band(min(broadcast_bands, default=HIGHEST_BAND + 1)),
            model.bloom_filter(sum(sizes.values())),
        )
    )

    def look_up_locally(texts: pa.Array) -> tuple[Columns, np.ndarray]:
        frequent, bloom_filter = broadcast_lookup.value
        tokens = tokenize(texts)
        candidates = (
            probe_bloom_filter(bloom_filter, *grams) for grams in extract_grams(tokens)
        )
        sums, pending = _sum_frequent_weights(
            frequent, *map(np.concatenate, zip(*candidates)), len(texts)
        )
        return {"n_tokens": np.diff(tokens.offsets), **sums}, pending

    schema = ", ".join(["n_tokens long", *(f"{name} double" for name in weight_cols)])
    docs = docs.drop("n_tokens", *weight_cols).select("*", text_hash())
    if len(broadcast_bands) == len(sizes):
        return replace_column(
            docs, "text", lambda texts: look_up_locally(texts)[0], schema
        )

    num_requests = estimate_tokens(docs)
    scored_dfs = []
    num_passes = min(
        get_shard_count(spark, num_requests) // _SHARDS_PER_PASS + 1, max_passes
    )
    if (
        num_shards := get_shard_count(spark, num_requests // num_passes)
    ) > _REQUEST_SHARDS_PER_SHARD * model.shards:
        model = model.in_shards(num_shards)
    output_schema = StructType(
        [*docs.drop("text").schema, *StructType.fromDDL(schema)]
    ).toNullable()
    num_partitions = max(
        num_partitions_for(num_shards), spark.sparkContext.defaultParallelism
    )
    for pass_idx in range(num_passes):
        pass_docs = docs.where(pmod("text_hash", lit(num_passes)) == pass_idx).coalesce(
            num_partitions
        )
        requests = _build_lookup_requests(
            pass_docs, look_up_locally, output_schema, model.shards
        )
        scored_dfs.append(
            store(_resolve_lookup_requests(requests, model, output_schema), "gram-sums")
        )
    broadcast_lookup.unpersist()
    return reduce(DataFrame.union, scored_dfs)


def _build_lookup_requests(
    docs: DataFrame,
    look_up_locally: Callable[[pa.Array], tuple[Columns, np.ndarray]],
    output_schema: StructType,
    num_shards: int,
) -> DataFrame:
    """For each ``batch`` of texts, emit its requests per ``shard`` and one ``local`` result row.

    Partitions are sorted so that a retried task produces the same batches with the same ids.
    """
    arrow_schema = to_arrow_schema(output_schema)

    def build_batch_requests(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch_id, (local_sums, pending) = batch["name"][0].as_py(), look_up_locally(
            batch["text"]
        )
        passthrough = dict(zip(arrow_schema.names, batch["row"].flatten()))
        local = (
            pa.RecordBatch.from_pydict({**passthrough, **local_sums}, arrow_schema)
            .serialize()
            .to_pybytes()
        )
        yield {
            "batch": [batch_id],
            "local": [local],
            "shard": [batch_id % num_shards],
            "records": [b""],
        }
        sharded = shard_by_key(pending, pending["gram"], num_shards)
        num_rows = len(sharded["shard"])
        yield {
            "batch": np.full(num_rows, batch_id),
            "local": pa.nulls(num_rows, pa.binary()),
            **sharded,
        }

    sorted_docs = docs.sortWithinPartitions("text_hash").select("text", packed())
    row_id = xxhash64(monotonically_increasing_id())
    passthrough = col("row").dropFields("text")
    return map_batches(
        sorted_docs.withColumns({"name": row_id, "row": passthrough}),
        build_batch_requests,
        _BATCH_SCHEMA,
    )


def _resolve_lookup_requests(
    requests: DataFrame, model: GramWeights, output_schema: StructType
) -> DataFrame:
    """Add the requested n-gram weights to the local results of :func:`_build_lookup_requests`."""
    entry_dtype = model.entry
    weight_cols = model.names
    arrow_schema = to_arrow_schema(output_schema)
    response_dtype = np.dtype(
        [("place", "i4"), *((name, "f8") for name in weight_cols)]
    )

    def look_up_in_shard(request_rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        lookups = unpack(request_rows, _REQUEST_DTYPE)
        row_idx = source_row_indices(request_rows, _REQUEST_DTYPE)
        (inverse_idx, unique_idx), text_idx = (
            distinct(lookups["gram"]),
            lookups["place"],
        )
        run_starts = np.flatnonzero(
            np.diff(row_idx, prepend=-1) | np.diff(text_idx, prepend=-1)
        )
        weights = look_up_weights(
            lookups["gram"][unique_idx], unpack(model_rows, entry_dtype)
        )
        sums = (
            np.add.reduceat(weights[name][inverse_idx], run_starts)
            for name in weight_cols
        )
        sizes = np.bincount(row_idx[run_starts], minlength=len(request_rows))
        responses = pack_record_runs(
            make_records(response_dtype, text_idx[run_starts], *sums), sizes
        )
        return request_rows.drop_columns("records").append_column("records", responses)

    def merge_partial_sums(batch_rows: pa.Table) -> pa.Table:
        responses = unpack(batch_rows.sort_by("shard"), response_dtype)
        local = pa.ipc.read_record_batch(
            batch_rows["local"].drop_null()[0].as_py(), arrow_schema
        )
        sum_by_text = partial(np.bincount, responses["place"], minlength=len(local))
        totals = {
            name: local[name].to_numpy() + sum_by_text(responses[name])
            for name in weight_cols
        }
        return pa.table({**dict(zip(arrow_schema.names, local.columns)), **totals})

    cogrouped = group_by_shard(requests, model.shards).cogroup(model.grouped())
    return (
        cogrouped.applyInArrow(look_up_in_shard, _BATCH_SCHEMA)
        .groupBy("batch")
        .applyInArrow(merge_partial_sums, output_schema)
    )


def _sum_frequent_weights(
    frequent: pd.DataFrame, text_idx: np.ndarray, keys: np.ndarray, num_texts: int
) -> tuple[Columns, np.ndarray]:
    """Sum frequent n-gram weights per text, and build requests for the rest, ordered by text."""
    row_idx, sum_by_text = frequent.index.get_indexer(keys), partial(
        np.bincount, minlength=num_texts
    )
    hits = np.flatnonzero(row_idx >= 0)
    misses = np.flatnonzero(row_idx < 0)
    hit_text_idx, row_idx = text_idx[hits], row_idx[hits]
    misses = misses[np.argsort(text_idx[misses], kind="stable")]
    sums = {
        w: sum_by_text(hit_text_idx, frequent[w].to_numpy()[row_idx]).astype(float)
        for w in frequent
    }
    return sums, make_records(_REQUEST_DTYPE, keys[misses], text_idx[misses])
