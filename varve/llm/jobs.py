"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``, ``url``) and ``embeddings``
(``vec_id``, ``embedding``), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from varve.llm import bpe
from varve.llm.columns import text_or_empty
from varve.llm.embedding_dedup import group_similar_vectors
from varve.llm.mixing import MixSettings, cyclic_weights, mix_sources
from varve.llm.quality import classify_quality
from varve.llm.simhash import group_near_duplicates
from varve.llm.suffix_dedup import remove_duplicate_substrings
from varve.llm.suffix_tree import SuffixTree
from varve.llm.tables import literal_table, read_table
from varve.llm.url_filters import RULE_SCHEMA, classify_urls

# The crawl's allowlist and blocklist rules, as (verdict, host, path prefix).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# Weights assigned to the sources round-robin, and the sampling budget for the training mix.
SOURCE_WEIGHTS = (3, 1, 2)
TRAINING_MIX = MixSettings(total_share=1.5, max_epochs=2)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL against the allowlist and blocklist rules."""
    rules = literal_table(spark, RULE_SCHEMA, URL_RULES)
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the training mix and report the number of words sampled from each document."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents and report per-document statistics."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document and report digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        expr("length(packed) DIV 4").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by its perplexity under a model trained on the trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(docs, trusted_documents(spark, data_dir))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree trained on a 90% split. Null ids are also held out."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    docs = read_table(spark, data_dir, "documents")
    tree = SuffixTree.train(docs.where(~held_out))
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
