"""Mix the sources of a corpus into shuffled shards according to target weights.

Weights are converted to a target word count per source. Each source's blocks are permuted once per
epoch, and the number needed to reach the target is its exact block quota. Quotas are allocated to
shards by recursive multivariate hypergeometric sampling. Each shard takes its own range of every
permutation and shuffles it locally. Planning uses only sizes; the text is joined in last.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from varve.llm.columns import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    document_key,
    let,
    null_safe_key,
    pick_packed_row,
    packed,
    text_or_empty,
    unpack_columns,
)
from varve.llm.hypergeometric import split_quotas
from varve.llm.tables import (
    count_duplicates,
    join_lookup_table,
    expand_numbered_duplicates,
    store,
)
from varve.operators.skew import find_hot_keys, salted_join
from varve.session import get_shuffle_partitions

_DOCUMENT_SOURCE_KEY = [*DOCUMENT_KEY, "source_no"]
_ROW_KEY = [*_DOCUMENT_SOURCE_KEY, "copy"]
_WORD_AND_SPACE = WORD_PATTERN + r"[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixSettings:
    """Sampling and sharding settings for a mix.

    The total budget is ``total_share`` times the corpus word count, and each source is capped at
    ``max_epochs`` times its own. Documents are split into blocks of up to ``block_words``, and a
    source's last block is truncated to meet its target exactly. With ``block_words=None``,
    documents are not split, and a source misses its target by at most half a document.
    """

    total_share: float = 1.0
    max_epochs: int = 1
    block_words: int | None = 1024
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.max_epochs, self.block_words, self.blocks_per_shard)
        if self.total_share < 0 or any(size is not None and size < 1 for size in sizes):
            raise ValueError(
                "the share must not be negative, nor epochs or sizes below 1"
            )


@dataclass(frozen=True)
class Mix:
    """The sampling and sharding plan for a mix.

    ``sources`` has each source's ``source_size`` and ``target``; ``sizes`` has a row per document.
    ``blocks`` maps each ``shard`` and ``position`` to a document span, given by its offset
    (``first_word``) and length (``words``).
    """

    sources: DataFrame
    sizes: DataFrame
    blocks: DataFrame

    def usage(self) -> DataFrame:
        """Report each input row's size, source size, words ``taken`` and output ``shards``."""
        usage_by_row = self.blocks.groupBy(*_ROW_KEY).agg(
            F.sum("words").alias("taken"),
            sort_array(collect_set("shard")).alias("shards"),
        )
        return self.sizes.join(usage_by_row, _ROW_KEY, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "origin.source",
            coalesce("shards", array()).alias("shards"),
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per block, with its ``text``, ``shard`` and ``position``."""
        keyed_docs = docs.select(*document_key(), _origin(), packed())
        docs_with_source = join_lookup_table(
            keyed_docs, self.sources.select("origin", "source_no"), ["origin"], "inner"
        )
        unique_docs = docs_with_source.groupBy(*_DOCUMENT_SOURCE_KEY).agg(
            pick_packed_row()
        )
        block = struct("first_word", "words", "shard", "position")
        blocks_by_row = self.blocks.groupBy(*_ROW_KEY, "size").agg(
            collect_list(block).alias("blocks")
        )
        joined = salted_join(
            blocks_by_row,
            unique_docs,
            _DOCUMENT_SOURCE_KEY,
            hot=find_hot_keys(self.sizes, _DOCUMENT_SOURCE_KEY),
        )
        text_and_metadata = {
            "whole": col("row.text"),
            "row": col("row").dropFields("text"),
        }
        block_rows = joined.withColumns(text_and_metadata).select(
            "row", inline(_block_texts(col("whole")))
        )
        block_columns = ("text", "shard", "position")
        return block_rows.select(
            *unpack_columns(docs.drop(*block_columns).columns), *block_columns
        )


def _block_texts(text: Column) -> Column:
    """Return each block's text, shard and position, tokenizing the document at most once."""

    def is_partial(block: Column) -> Column:
        return block["words"] < col("size")

    def build_block(block: Column, words: Column) -> Column:
        block_text = array_join(
            F.slice(words, block["first_word"] + 1, block["words"]), ""
        )
        location_fields = (block[name].alias(name) for name in ("shard", "position"))
        return struct(
            when(is_partial(block), block_text).otherwise(text).alias("text"),
            *location_fields,
        )

    tokens = regexp_extract_all(text, lit(_WORD_AND_SPACE), 0)
    return let(
        when(exists("blocks", is_partial), tokens),
        lambda words: transform("blocks", lambda block: build_block(block, words)),
    )


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in weights])[source_index % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) by each source's ``weight``.

    Sizes are word counts, so null and blank texts have size 0 and are never sampled. A null source
    is treated like any other; sources without a positive weight are not sampled. Every row counts
    as a document, including duplicates and rows with a null ID. Other columns are ignored. The
    result is deterministic for the same rows and settings, regardless of partitioning.
    """
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.select("doc_id", *document_key(), _origin(), word_count)
    numbered_docs = store(
        expand_numbered_duplicates(count_duplicates(doc_sizes)), "sizes"
    )
    sources = store(
        _compute_source_targets(numbered_docs, weights, settings), "targets"
    )
    sizes = join_lookup_table(numbered_docs, sources, ["origin"], "inner")

    sampled_blocks = store(
        _sample_blocks(_split_into_blocks(sizes, settings), settings), "drawn-blocks"
    )
    source_quotas = sampled_blocks.groupBy("source_no").agg(count("*").alias("quota"))
    shard_quotas = split_quotas(source_quotas, settings.blocks_per_shard, settings.seed)
    draw_indices = sequence("first", col("first") + col("quota") - 1)
    slots = shard_quotas.select(
        "shard", "source_no", explode(draw_indices).alias("draw")
    )

    sort_key = xxhash64(lit(settings.seed), "shard", "source_no", "draw")
    shard_window = Window.partitionBy("shard").orderBy(sort_key, "source_no", "draw")
    # The slots are exploded from one row, so Spark would underestimate and broadcast them.
    assigned_blocks = sampled_blocks.join(slots.hint("merge"), ["source_no", "draw"])
    return Mix(
        sources,
        sizes,
        assigned_blocks.withColumn("position", row_number().over(shard_window) - 1),
    )


def _origin() -> Column:
    return null_safe_key("source").alias("origin")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources.

    This is water-filling: sources reach their caps in order of cap / weight. Each source yields a
    rate in words per unit weight, assuming all earlier ones are capped. The highest rate applies.
    """
    positive_weights = (
        weights.where("weight > 0")
        .groupBy(_origin())
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weight = col("weight")
    cap = col("source_size") * float(settings.max_epochs)
    global_window = Window.partitionBy()
    cumulative_window = Window.orderBy((cap / weight).asc_nulls_last(), "origin")

    budget = F.sum("source_size").over(global_window) * float(settings.total_share)
    allocated = F.sum(cap).over(cumulative_window) - cap
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(cumulative_window)
        + weight
    )
    source_rates = source_sizes.join(positive_weights, "origin", "left").withColumn(
        "rate", (budget - allocated) / remaining_weight
    )
    uncapped_target = coalesce(F.max("rate").over(global_window) * weight, lit(0.0))
    return source_rates.select(
        "origin",
        row_number().over(Window.orderBy("origin")).alias("source_no"),
        "source_size",
        least(cap, uncapped_target).alias("target"),
    )


def _split_into_blocks(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Split documents into blocks, repeated for each epoch needed to reach the source's target."""
    size = col("size")
    first_word = col("first_word")
    block_size = size if settings.block_words is None else lit(settings.block_words)
    epochs = sequence(lit(1), ceil(col("target") / col("source_size")))
    return (
        sizes.where("size > 0 AND target > 0")
        .select(*_ROW_KEY, "doc_id", "size", "target", explode(epochs).alias("epoch"))
        .withColumn("first_word", explode(sequence(lit(0), size - 1, block_size)))
        .withColumn("words", least(block_size, size - first_word))
    )


def _sample_blocks(blocks: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample each source's blocks in permuted order up to its target, numbering them as ``draw``.

    Blocks are sorted by a hash whose leading bits split a source into buckets. Buckets are numbered
    in parallel, offset by the totals of earlier buckets, so no task sorts a whole source.
    """
    bucket_bits = (4 * get_shuffle_partitions(blocks.sparkSession)).bit_length()
    sort_key = xxhash64(lit(settings.seed), "epoch", *_ROW_KEY, "first_word")
    bucketed_blocks = blocks.withColumns(
        {"lot": sort_key, "stretch": shiftright(sort_key, 64 - bucket_bits)}
    )
    bucket_key = ["source_no", "epoch", "stretch"]
    words = col("words")

    source_window = Window.partitionBy("source_no").orderBy("epoch", "stretch")
    bucket_totals = bucketed_blocks.groupBy(*bucket_key).agg(
        count("*").alias("n"), F.sum(words).alias("words")
    )
    bucket_offsets = bucket_totals.select(
        *bucket_key,
        (F.sum("n").over(source_window) - col("n")).alias("blocks_before"),
        (F.sum(words).over(source_window) - words).alias("words_before"),
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy(
        "lot", *_ROW_KEY, "first_word"
    )
    preceding_words = col("words_before") + F.sum(words).over(bucket_window) - words
    numbered_blocks = bucketed_blocks.join(bucket_offsets, bucket_key).withColumns(
        {
            "draw": col("blocks_before") + row_number().over(bucket_window) - 1,
            "wanted": F.round("target").cast("long") - preceding_words,
        }
    )
    if settings.block_words is None:
        sampled_blocks = numbered_blocks.where("2 * wanted >= words")
    else:
        sampled_blocks = numbered_blocks.where("wanted > 0").withColumn(
            "words", least(words, "wanted")
        )
    return sampled_blocks.select(
        *_ROW_KEY, "doc_id", "size", "epoch", "first_word", "words", "draw"
    )
