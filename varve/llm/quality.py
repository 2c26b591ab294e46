"""Quality filtering by perplexity under a model of trusted text, with a threshold per language."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    log10,
    percentile,
    posexplode,
    sort_array,
    split,
    sqrt,
    struct,
    xxhash64,
)

from varve.llm.columns import (
    DOCUMENT_KEY,
    doc_order,
    document_key,
    null_safe_key,
    packed,
)
from varve.llm.kneser_ney import KneserNey
from varve.llm.tables import join_lookup_table, store, working_tables
from varve.operators.sequence import add_surrogate_key
from varve.operators.skew import broadcast_if_small

# Quantile resolution: the number of histogram bins per factor of ten in perplexity.
_BINS_PER_DECADE = 1000
# The tolerance stops growing below this token count; otherwise any very short text would pass.
_MIN_TOKENS = 10


@dataclass(frozen=True)
class QualitySettings:
    """Settings for fitting the quality classifier.

    A model of the given ``order`` is trained on half of the trusted documents, with no size limit.
    The held-out half, which the model must not have seen, sets each language's threshold at the
    given ``quantile`` of their perplexities. The split is by a hash of the ids. Perplexity is noisy
    for short texts, so a text of ``n`` tokens may exceed its threshold by a factor of
    ``10 ** (leeway / sqrt(n))``.
    """

    order: int = 3
    quantile: float = 0.99
    leeway: float = 1.5

    def __post_init__(self) -> None:
        if not 0 < self.quantile <= 1:
            raise ValueError("the quantile must be in (0, 1]")


def classify_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Classify ``docs``, using those whose ``doc_id`` is in ``trusted`` as the reference corpus.

    Reads ``doc_id``, ``text`` and ``lang``; other columns are ignored. For each row, returns
    ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, its threshold (``ceiling``) and ``keep``,
    which is true if the text has words and does not exceed the threshold. Null and blank texts are
    therefore rejected. A null language is treated as its own language, and a language without
    held-out trusted text has no threshold. Duplicate rows and null ids are classified normally.
    """
    return _classify_documents(docs, trusted, settings).drop("document")


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`classify_quality` flags as ``keep``."""
    join_keys = [*DOCUMENT_KEY, "language"]
    rejected = _classify_documents(docs, trusted, settings).where(~col("keep"))
    rejected_keys = rejected.select("document.*", _language_key()).distinct()
    keyed_docs = docs.select(*document_key(), _language_key(), packed())
    return join_lookup_table(
        keyed_docs, store(rejected_keys, "rejected"), join_keys, "left_anti"
    ).select("row.*")


def _language_key() -> Column:
    return null_safe_key("lang").alias("language")


def _classify_documents(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings
) -> DataFrame:
    trusted_ids = (
        trusted.select("doc_id")
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    ranked_ids = add_surrogate_key(
        store(trusted_ids, "trusted"), [xxhash64("doc_id"), "doc_id"], "rank"
    )
    train_size = (ranked_ids.count() + 1) // 2
    is_train = col("rank") <= train_size
    train_ids = broadcast_if_small(
        store(ranked_ids.where(is_train).select("doc_id"), "training-ids"), train_size
    )
    with working_tables(docs.sparkSession, hand_on=True) as materialize:
        train_texts = _remove_boilerplate(docs.join(train_ids, "doc_id", "left_semi"))
        model = KneserNey.train(train_texts, settings.order)
        scores = materialize(
            model.score(docs.select("doc_id", "lang", "text")), "perplexities"
        )

    scores = scores.select("*", _language_key())
    held_out_ids = ranked_ids.where(~is_train).select("doc_id")
    held_out_scores = scores.where("n_tokens > 1").join(
        held_out_ids, "doc_id", "left_semi"
    )
    quantiles = store(
        _perplexity_quantiles(held_out_scores, settings.quantile), "quantiles"
    )

    sqrt_tokens = sqrt(greatest("n_tokens", lit(_MIN_TOKENS)))
    threshold = col("quantile") * F.pow(10.0, settings.leeway / sqrt_tokens)
    within_threshold = coalesce(col("perplexity") <= threshold, lit(True))
    return join_lookup_table(scores, quantiles, ["language"], "left").select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        threshold.alias("ceiling"),
        (within_threshold & (col("n_tokens") > 1)).alias("keep"),
        struct(doc_order(), "text_hash").alias("document"),
    )


def _remove_boilerplate(docs: DataFrame) -> DataFrame:
    """Remove lines that appear in more than one document.

    The model would memorize them, and their low perplexity would mask low-quality text around them.
    """
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("place", "line")
    )
    lines = lines.where("line <> ''").withColumn("line_hash", xxhash64("line"))
    line_flags = lines.groupBy("line_hash").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("several")
    )
    shared_hashes = store(
        line_flags.where("several").select("line_hash"), "shared-lines"
    )
    content_lines = join_lookup_table(lines, shared_hashes, ["line_hash"], "left_anti")
    ordered_lines = sort_array(collect_set(struct("place", "line")))["line"]
    return content_lines.groupBy("doc_id").agg(
        array_join(ordered_lines, "\n").alias("text")
    )


def _perplexity_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute the perplexity quantile for each language.

    Binning leaves few distinct values, so each task shuffles only a small histogram.
    """
    log_bin = ceil(log10("perplexity") * _BINS_PER_DECADE)
    quantile_value = F.pow(10.0, percentile(log_bin, quantile) / _BINS_PER_DECADE)
    return scores.groupBy("language").agg(quantile_value.alias("quantile"))
