"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root predicts a word from the corpus's unigram counts. Every other node is a context of one or
more words, and its parent is the same context without the oldest word. A context is retained only
if its next-word distribution diverges from its parent's, so the context length is variable. Each
token is scored using the longest suffix of its history that is a node in the tree.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from varve.llm.batches import MEGABYTE, Columns, map_batches
from varve.llm.gram_weights import (
    BANDS_PER_DOUBLING,
    HIGHEST_BAND,
    GramWeights,
    build_bloom_filter,
    entry_dtype,
    map_packed,
    probe_bloom_filter,
    storing_weights,
)
from varve.llm.ngrams import (
    END,
    START_SYMBOL,
    Tokens,
    estimate_tokens,
    state_to_gram,
    gram_to_state,
    sum_gram_weights,
)
from varve.llm.shards import (
    PACKED_SCHEMA,
    group_by_shard,
    shard_by_key,
    distinct,
    select_record_kind,
    select_record_types,
    make_records,
    get_shard_count,
    combine_record_kinds,
    pack_for_shard,
    unpack,
)
from varve.llm.tables import releasing_shuffles, stored_meanwhile, working_tables

# Candidate backoff weights: the fraction of probability mass a node assigns to its parent.
BACKOFFS = (0.01, 0.1, 0.3, 0.5, 0.7, 0.9, 0.99)
# One occurrence of a symbol is held out and one is discounted, so a gain requires at least three.
# A context without such a symbol has negative divergence, as do all contexts that extend it.
_MIN_COUNT_FOR_GAIN = 3
_WEIGHTS = ("known", "root", "gain")
_ENTRY_DTYPE = entry_dtype(*_WEIGHTS)

# Record types shuffled while fitting one level.
_STATE_DTYPE = np.dtype([("state", "i8")])
_SUCCESSOR_DTYPE = np.dtype([("state", "i8"), ("symbol", "i8"), ("count", "i8")])
_CONTEXT_DTYPE = np.dtype([("state", "i8"), ("parent", "i8"), ("total", "i8")])
_PRIOR_DTYPE = np.dtype([("gram", "i8"), ("chance", "f8")])
_WITH_CONTEXT_DTYPE = np.dtype(
    [*_SUCCESSOR_DTYPE.descr, ("parent", "i8"), ("total", "i8")]
)
_WITH_PRIOR_DTYPE = np.dtype([*_WITH_CONTEXT_DTYPE.descr, ("prior", "f8")])
# Record types produced by fitting and consumed by pruning.
_NODE_DTYPE = np.dtype([*_CONTEXT_DTYPE.descr, ("divergence", "f8"), ("backoff", "f8")])
_GAIN_DTYPE = np.dtype(
    [("state", "i8"), ("symbol", "i8"), ("band", "i1"), ("gain", "f8")]
)

_FRONTIER_SCHEMA = "shard long, contexts binary, priors binary"
_FITTED_SCHEMA = f"{_FRONTIER_SCHEMA}, nodes binary, gains binary"
_PRUNED_SCHEMA = "shard long, nodes binary, parents binary, entries binary"
# There are far fewer repeated n-grams than tokens, so they need fewer shards.
_TOKENS_PER_REPEATED_GRAM = 3
# Approximate size of an entry, in units of the records that shards are sized for.
_RECORDS_PER_ENTRY = 3

_tokenize = partial(Tokens.of, lower_case=True)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for training the tree.

    Every context of up to ``max_depth`` words is retained, along with its suffixes, if its
    divergence is at least ``min_divergence`` nats per token, however rare it is in the corpus. The
    root adds ``pseudocount`` to the count of every word and of a single unknown word.
    """

    max_depth: int = 3
    min_divergence: float = 0.01
    pseudocount: float = 0.1

    def __post_init__(self) -> None:
        if self.max_depth < 0 or self.min_divergence < 0 or self.pseudocount <= 0:
            raise ValueError(
                "depth and divergence must not be negative, and pseudocount positive"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A trained tree: the ``nodes`` at each depth starting from 1, and their symbol ``weights``."""

    nodes: tuple[DataFrame, ...]
    weights: GramWeights
    train_tokens: int
    unknown_word: float

    @classmethod
    def train(
        cls, docs: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "SuffixTree":
        """Train the tree on the ``text`` of all ``docs``, with one pass over them per depth.

        Tokens are words with A to Z lowercased, plus one end token per text, even if null or empty.
        """
        spark = docs.sparkSession
        with (
            storing_weights(spark, _ENTRY_DTYPE) as append_weights,
            working_tables(spark) as store_result,
            releasing_shuffles(spark),
            ExitStack() as exit_stack,
        ):
            word_counts = exit_stack.enter_context(stored_meanwhile(_count_words(docs)))
            num_tokens, vocab_size = _count_totals(word_counts)
            root = _RootDistribution(
                settings.pseudocount,
                num_tokens + settings.pseudocount * (vocab_size + 1),
            )
            num_shards = get_shard_count(spark, num_tokens // _TOKENS_PER_REPEATED_GRAM)

            levels = [
                _Level.stored(
                    root.level(word_counts, num_shards), num_shards, exit_stack
                )
            ]
            while len(levels) <= settings.max_depth and levels[-1].contexts:
                levels.append(
                    _fit_level(docs, len(levels), num_tokens, levels[-1], exit_stack)
                )

            num_entries = vocab_size + sum(level.priors for level in levels[1:])
            num_entry_shards = get_shard_count(spark, _RECORDS_PER_ENTRY * num_entries)
            node_dfs, entry_dfs, parents_df = (
                [],
                [root.entries(word_counts, num_entry_shards)],
                word_counts.limit(0),
            )
            for level in reversed(levels[1:]):
                with level.table:
                    pruned_df = _prune_level(
                        level, parents_df, settings.min_divergence, num_entry_shards
                    )
                    pruned_df = exit_stack.enter_context(stored_meanwhile(pruned_df))
                node_dfs.insert(
                    0,
                    _unpack_nodes(
                        store_result(
                            select_record_kind(pruned_df, "nodes"), "suffix-tree-nodes"
                        )
                    ),
                )
                entry_dfs.append(select_record_kind(pruned_df, "entries"))
                parents_df = select_record_kind(pruned_df, "parents")
            weights = append_weights(
                reduce(DataFrame.union, entry_dfs), num_entry_shards
            )
        return cls(
            tuple(node_dfs),
            weights,
            num_tokens,
            math.log10(root.pseudocount / root.mass),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log10 probability of each ``text`` under the full tree and the root alone.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (root only) and ``score``. Each input row produces one output row, including duplicates and
        null ids; other columns are ignored. A tree trained on no documents contains only the
        unknown word and scores every text as 0.
        """
        walk_fn = partial(_walk_tree, depth=len(self.nodes))
        with releasing_shuffles(docs.sparkSession):
            sums_df = sum_gram_weights(
                docs.select("doc_id", "text"), self.weights, _tokenize, walk_fn
            )
        base_score = col("n_tokens") * self.unknown_word + col("root")
        return sums_df.select(
            "doc_id",
            "n_tokens",
            col("known").cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain")).alias("score"),
        )


def _walk_tree(tokens: Tokens, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the tree from the root to each token's longest suffix state.

    That state's probability is the root's multiplied by each node's ratio to its parent along the
    path. Longer suffixes are not in the tree, so they have no weights.
    """
    text_ids = tokens.text_numbers()
    for state in tokens.states(depth):
        yield text_ids, state ^ tokens.symbols


@dataclass(frozen=True)
class _Level:
    """The packed ``rows`` of one level, with counts of ``contexts`` and ``priors`` for the next.

    Closing ``table`` deletes the stored rows.
    """

    rows: DataFrame
    shards: int
    contexts: int
    priors: int
    table: ExitStack

    @classmethod
    def stored(cls, df: DataFrame, num_shards: int, exit_stack: ExitStack) -> "_Level":
        level_stack = exit_stack.enter_context(ExitStack())
        df = level_stack.enter_context(stored_meanwhile(df))
        byte_totals = (
            coalesce(F.sum(length(name)), lit(0)) for name in ("contexts", "priors")
        )
        context_bytes, prior_bytes = df.agg(*byte_totals).first()
        return cls(
            df,
            num_shards,
            context_bytes // _CONTEXT_DTYPE.itemsize,
            prior_bytes // _PRIOR_DTYPE.itemsize,
            level_stack,
        )

    def sieve(self) -> Broadcast:
        """Build and broadcast a Bloom filter of the contexts and their parents' n-grams."""
        grouped = group_by_shard(
            select_record_types(self.rows, "contexts", "priors"), self.shards
        )
        num_keys = self.contexts + self.priors
        bloom_filter = build_bloom_filter(
            grouped, self.shards, num_keys, contexts=_CONTEXT_DTYPE, priors=_PRIOR_DTYPE
        )
        return self.rows.sparkSession.sparkContext.broadcast(bloom_filter)


@dataclass(frozen=True)
class _RootDistribution:
    """Unigram distribution with additive smoothing: ``(count + pseudocount) / mass``."""

    pseudocount: float
    mass: float

    def level(self, word_counts: DataFrame, num_shards: int) -> DataFrame:
        """Build the root level's contexts and priors.

        The end token has no successors, so its count is used for the equally frequent start token.
        """

        def build_root_frontier(batch: pa.RecordBatch) -> Iterator[Columns]:
            successors = unpack(batch, _SUCCESSOR_DTYPE)
            successors = successors.compress(successors["count"] > 1)
            symbol = successors["symbol"]
            count = successors["count"]
            state = gram_to_state(np.where(symbol == END, START_SYMBOL, symbol))
            contexts = make_records(_CONTEXT_DTYPE, state, successors["state"], count)
            priors = make_records(
                _PRIOR_DTYPE, symbol, (count + self.pseudocount) / self.mass
            )
            for output_batch in combine_record_kinds(
                **_build_frontier(contexts, priors, num_shards)
            ).to_batches():
                yield dict(zip(output_batch.column_names, output_batch.columns))

        return map_packed(word_counts, build_root_frontier, _FRONTIER_SCHEMA)

    def entries(self, word_counts: DataFrame, num_shards: int) -> DataFrame:
        """Build weight entries with each word's log10 probability gain over the unknown word."""

        def compute_weights(batch: pa.RecordBatch) -> Iterator[Columns]:
            successors = unpack(batch, _SUCCESSOR_DTYPE)
            gain = np.log10((successors["count"] + self.pseudocount) / self.pseudocount)
            entries = _build_entries(
                successors["symbol"],
                _frequency_band(successors["count"]),
                known=1.0,
                root=gain,
            )
            yield shard_by_key(entries, entries["gram"], num_shards)

        return map_packed(word_counts, compute_weights, PACKED_SCHEMA)


def _count_successors(
    texts: pa.Array, depth: int, bloom_filter: np.ndarray | None = None
) -> np.ndarray:
    """Count how often each ``symbol`` follows each ``state`` at ``depth`` in a batch of texts.

    A symbol can repeat in a context only if it repeats in the parent. ``bloom_filter`` keeps all
    such pairs and drops most others before the shuffle.
    """
    tokens = _tokenize(texts)
    *ancestor_states, state = tokens.states(depth)
    indices = np.arange(len(state))
    if bloom_filter is not None:
        for keys in (state, ancestor_states[-1] ^ tokens.symbols):
            indices, _ = probe_bloom_filter(bloom_filter, indices, keys[indices])
    return _aggregate_counts(
        state.view(np.int64)[indices], tokens.symbols.view(np.int64)[indices]
    )


def _aggregate_counts(
    state: np.ndarray, symbol: np.ndarray, count: np.ndarray | None = None
) -> np.ndarray:
    gram_ids, unique_indices = distinct(state ^ symbol)
    return make_records(
        _SUCCESSOR_DTYPE,
        state[unique_indices],
        symbol[unique_indices],
        np.bincount(gram_ids, count),
    )


def _merge_partial_counts(partial_counts: pa.Table) -> np.ndarray:
    successors = unpack(partial_counts, _SUCCESSOR_DTYPE)
    return _aggregate_counts(
        successors["state"], successors["symbol"], successors["count"]
    )


def _count_words(docs: DataFrame) -> DataFrame:
    """Return word counts as packed successor records of the root."""
    num_shards = get_shard_count(
        docs.sparkSession, estimate_tokens(docs) // _TOKENS_PER_REPEATED_GRAM
    )

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        successors = _count_successors(batch["text"], 0)
        yield shard_by_key(successors, successors["symbol"], num_shards)

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        return pa.table(
            pack_for_shard(partial_counts, _merge_partial_counts(partial_counts))
        )

    partial_counts_df = map_batches(
        docs.select("text"), count_batch, PACKED_SCHEMA, size=2 * MEGABYTE
    )
    return group_by_shard(partial_counts_df, num_shards).applyInArrow(
        merge_counts, PACKED_SCHEMA
    )


def _count_totals(word_counts: DataFrame) -> tuple[int, int]:
    """Return the total token count and the vocabulary size."""

    def sum_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = unpack(batch, _SUCCESSOR_DTYPE)["count"]
        yield {"tokens": [counts.sum()], "kinds": [len(counts)]}

    num_tokens, vocab_size = (
        map_packed(word_counts, sum_batch, "tokens long, kinds long")
        .groupBy()
        .sum()
        .first()
    )
    return num_tokens or 0, vocab_size or 0


def _build_frontier(
    contexts: np.ndarray, priors: np.ndarray, num_shards: int
) -> dict[str, Columns]:
    """Shard the next level's priors and contexts, dropping contexts too rare to produce a gain."""
    contexts = contexts.compress(contexts["total"] >= _MIN_COUNT_FOR_GAIN)
    return {
        "contexts": shard_by_key(contexts, contexts["state"], num_shards),
        "priors": shard_by_key(priors, priors["gram"], num_shards),
    }


def _fit_level(
    docs: DataFrame,
    depth: int,
    tokens: int,
    parent_level: _Level,
    exit_stack: ExitStack,
) -> _Level:
    """Fit the nodes at one depth, computing their divergences and per-symbol gains.

    Successors are grouped by n-gram for counting, by state to join their context, by parent n-gram
    to join the prior, and by state again to estimate divergence. They stay packed throughout.
    """
    bloom_filter = parent_level.sieve()
    num_token_shards = get_shard_count(docs.sparkSession, tokens)
    num_shards = parent_level.shards

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        successors = _count_successors(batch["text"], depth, bloom_filter.value)
        yield shard_by_key(
            successors, successors["state"] ^ successors["symbol"], num_token_shards
        )

    def merge_and_drop_singletons(partial_counts: pa.Table) -> pa.Table:
        successors = _merge_partial_counts(partial_counts)
        successors = successors.compress(successors["count"] > 1)
        return pa.table(shard_by_key(successors, successors["state"], num_shards))

    def join_contexts(successor_table: pa.Table, context_table: pa.Table) -> pa.Table:
        successors = unpack(successor_table, _SUCCESSOR_DTYPE)
        contexts = unpack(context_table, _CONTEXT_DTYPE)
        eligible_states = successors["state"][
            successors["count"] >= _MIN_COUNT_FOR_GAIN
        ]
        contexts = contexts.compress(
            pd.Index(contexts["state"].copy()).isin(eligible_states)
        )
        successors = _join_records(
            _WITH_CONTEXT_DTYPE, successors, successors["state"].copy(), contexts
        )
        return pa.table(
            shard_by_key(
                successors, successors["parent"] ^ successors["symbol"], num_shards
            )
        )

    def join_priors(successor_table: pa.Table, prior_table: pa.Table) -> pa.Table:
        successors = unpack(successor_table, _WITH_CONTEXT_DTYPE)
        successors = _join_records(
            _WITH_PRIOR_DTYPE,
            successors,
            successors["parent"] ^ successors["symbol"],
            unpack(prior_table, _PRIOR_DTYPE),
        )
        return pa.table(shard_by_key(successors, successors["state"], num_shards))

    def smooth_shard(successor_table: pa.Table) -> pa.Table:
        return _smooth_nodes(successor_table, num_shards)

    df = map_batches(docs.select("text"), count_batch, PACKED_SCHEMA, size=2 * MEGABYTE)
    with stored_meanwhile(
        group_by_shard(df, num_token_shards).applyInArrow(
            merge_and_drop_singletons, PACKED_SCHEMA
        )
    ) as df:
        bloom_filter.unpersist()
        for join_fn, kind in ((join_contexts, "contexts"), (join_priors, "priors")):
            cogrouped = group_by_shard(df, num_shards).cogroup(
                group_by_shard(select_record_kind(parent_level.rows, kind), num_shards)
            )
            df = cogrouped.applyInArrow(join_fn, PACKED_SCHEMA)
        return _Level.stored(
            group_by_shard(df, num_shards).applyInArrow(smooth_shard, _FITTED_SCHEMA),
            num_shards,
            exit_stack,
        )


def _join_records(
    dtype: np.dtype, left: np.ndarray, join_keys: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Inner join ``left`` to ``right``, matching ``join_keys`` to the first field of ``right``."""
    key_field, *value_fields = right.dtype.names
    indices = pd.Index(right[key_field].copy()).get_indexer(join_keys)
    left, right = left.compress(indices >= 0), right.take(indices[indices >= 0])
    return make_records(
        dtype, *(left[n] for n in left.dtype.names), *(right[n] for n in value_fields)
    )


def _smooth_nodes(successor_table: pa.Table, num_shards: int) -> pa.Table:
    """Smooth the nodes of one shard and estimate their divergences.

    A node distributes ``1 - backoff`` of its mass over repeat occurrences of its symbols and backs
    off to its parent for the rest. Divergence from the parent is a leave-one-out estimate, since
    with thousands of rare words every context would otherwise look informative. Each node uses
    the backoff weight that maximizes this estimate.
    """
    successors = unpack(successor_table, _WITH_PRIOR_DTYPE)
    (node_ids, unique_indices), count, prior = (
        distinct(successors["state"]),
        successors["count"],
        successors["prior"],
    )
    discounted_total = np.bincount(node_ids, count - 1)[node_ids]
    leave_one_out_prob = (count - 2) / np.maximum(discounted_total - 1, 1)

    def estimate_divergence(backoff: float) -> np.ndarray:
        gain = np.bincount(
            node_ids,
            count * np.log((1 - backoff) * leave_one_out_prob / prior / backoff + 1),
        )
        return gain / successors["total"][unique_indices] + math.log(backoff)

    divergences = np.array([estimate_divergence(backoff) for backoff in BACKOFFS])
    backoff = np.array(BACKOFFS)[divergences.argmax(axis=0)][node_ids]
    probability = (1 - backoff) * (count - 1) / discounted_total + backoff * prior

    best_fit = divergences.max(axis=0), backoff[unique_indices]
    nodes = make_records(
        _NODE_DTYPE,
        *(successors[name][unique_indices] for name in _CONTEXT_DTYPE.names),
        *best_fit,
    )
    state = successors["state"]
    symbol = successors["symbol"]
    gains = make_records(
        _GAIN_DTYPE,
        state,
        symbol,
        _frequency_band(count),
        np.log10(probability / backoff / prior),
    )
    extended_states = gram_to_state(state ^ symbol), gram_to_state(
        successors["parent"] ^ symbol
    )
    contexts = make_records(_CONTEXT_DTYPE, *extended_states, count).compress(
        symbol != END
    )
    return combine_record_kinds(
        **_build_frontier(
            contexts,
            make_records(_PRIOR_DTYPE, state ^ symbol, probability),
            num_shards,
        ),
        nodes=pack_for_shard(successor_table, nodes),
        gains=pack_for_shard(successor_table, gains),
    )


def _prune_level(
    level: _Level, parents_df: DataFrame, min_divergence: float, num_entry_shards: int
) -> DataFrame:
    """Keep nodes that meet ``min_divergence`` or are in ``parents_df``, and build their entries.

    Gains are stored on a node's own symbols, and its backoff penalty on the n-gram that leads to
    it. No n-gram leads to the start of a text, so that penalty is stored on the end token instead.
    """
    num_shards = level.shards

    def prune_shard(fitted_table: pa.Table, parent_table: pa.Table) -> pa.Table:
        nodes = unpack(fitted_table, _NODE_DTYPE, "nodes")
        gains = unpack(fitted_table, _GAIN_DTYPE, "gains")
        is_parent = pd.Index(nodes["state"].copy()).isin(
            unpack(parent_table, _STATE_DTYPE)["state"]
        )
        nodes = nodes.compress(is_parent | (nodes["divergence"] >= min_divergence))
        gains = gains.compress(
            pd.Index(gains["state"].copy()).isin(nodes["state"].copy())
        )
        history = state_to_gram(nodes["state"])
        parents = pd.unique(nodes["parent"].copy())
        backoff_grams = np.where(history == START_SYMBOL, END, history)
        backoff_entries = _build_entries(
            backoff_grams,
            _frequency_band(nodes["total"]),
            gain=np.log10(nodes["backoff"]),
        )
        gain_entries = _build_entries(
            gains["state"] ^ gains["symbol"], gains["band"], gain=gains["gain"]
        )
        entries = np.concatenate((gain_entries, backoff_entries))
        return combine_record_kinds(
            nodes=pack_for_shard(fitted_table, nodes),
            parents=shard_by_key(parents, parents, num_shards),
            entries=shard_by_key(entries, entries["gram"], num_entry_shards),
        )

    cogrouped = group_by_shard(
        select_record_types(level.rows, "nodes", "gains"), num_shards
    ).cogroup(group_by_shard(parents_df, num_shards))
    return cogrouped.applyInArrow(prune_shard, _PRUNED_SCHEMA)


def _unpack_nodes(packed_df: DataFrame) -> DataFrame:
    def unpack_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        nodes = unpack(batch, _NODE_DTYPE)
        yield {name: nodes[name].copy() for name in _NODE_DTYPE.names}

    schema = "state long, parent long, total long, divergence double, backoff double"
    return map_packed(packed_df, unpack_batch, schema)


def _frequency_band(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.floor(BANDS_PER_DOUBLING * np.log2(counts)), HIGHEST_BAND)


def _build_entries(
    grams: np.ndarray, bands: np.ndarray, **weights: np.ndarray | float
) -> np.ndarray:
    weight_columns = (
        np.broadcast_to(weights.get(name, 0.0), len(grams)) for name in _WEIGHTS
    )
    return make_records(_ENTRY_DTYPE, grams, bands, *weight_columns)
