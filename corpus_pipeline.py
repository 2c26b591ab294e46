"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage but
the last returns the ``documents`` schema and drops extra columns. Empty input yields empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from varve.llm import bpe
from varve.llm.jobs import SOURCE_WEIGHTS, TRAINING_MIX, trusted_documents
from varve.llm.mixing import cyclic_weights, mix_sources
from varve.llm.quality import drop_low_quality
from varve.llm.simhash import drop_near_duplicates
from varve.llm.suffix_dedup import remove_duplicate_substrings
from varve.llm.tables import read_table, working_tables

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank ones."""
    return drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS), trusted_documents(spark, sf_dir)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates using SimHash, keeping the lowest-id row of each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that also occur in a lower-id document, respecting character boundaries.

    Documents emptied by the removal are dropped. Documents with no duplicate substrings, including
    those with null text, pass through unchanged.
    """
    deduped = remove_duplicate_substrings(
        docs.select(*DOCUMENT_COLUMNS), whole_characters=True
    )
    is_unchanged = size("spans") == 0
    kept_text = col("kept").cast("string")
    updates = {
        "text": when(is_unchanged, col("text")).otherwise(kept_text),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(length(kept_text)),
    }
    return (
        deduped.where(is_unchanged | (kept_text != ""))
        .withColumns(updates)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight, sorted by mix position within each shard.

    A document appears once for each time it is sampled. Documents with no words are never sampled.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mix_settings = replace(TRAINING_MIX, block_words=None)
    mixed = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS), mix_settings).texts(
        docs
    )
    sorted_docs = mixed.repartition("shard").sortWithinPartitions("shard", "position")
    return sorted_docs.select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, verified by decoding. Null text has no tokens."""
    encoded = bpe.encode(
        docs.select(*DOCUMENT_COLUMNS), bpe.Vocabulary.read(), verify=True
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with working_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
