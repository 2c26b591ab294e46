"""URL allowlists and blocklists, matched using an inverted index on each rule's rarest token.

A list can contain millions of patterns, too many to test against every URL. Each rule is indexed
by one *token*, an alphanumeric sequence that every matching URL must contain. Each URL is joined
to the rules indexed by its own tokens, and only those rules' regular expressions are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    struct,
    transform,
    when,
)

from varve.llm.columns import lower_ascii
from varve.llm.tables import (
    count_duplicates,
    join_lookup_table,
    expand_duplicates,
    store,
)

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# An alphanumeric sequence next to a wildcard may be only part of the URL's token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Every URL has this token. It is the index key for rules with no complete token of their own.
_MATCH_ALL_TOKEN = ""


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the best matching ``rule``, ``verdict`` and ``url``.

    The host follows the first ``://`` and has A to Z lowercased; the path ends before ``?`` or
    ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's; ``*`` matches any characters, and an empty or null host matches any host.
    The longest rule takes precedence, with ties going to ``block``. Unmatched URLs get ``default``.

    Each row of ``pages`` produces one output row, including duplicates and null ids. Other columns
    are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    index_df = index_rules(rules, pages)
    urls_df = _with_host_and_path(count_duplicates(pages.select("page_id", "url")))
    joined_df = join_lookup_table(_explode_tokens(urls_df), index_df, ["token"], "left")
    candidates_df = joined_df.where(
        isnotnull("rule") | (col("token") == _MATCH_ALL_TOKEN)
    )

    is_match = rlike("host", "host_pattern") & rlike("path", "path_pattern")
    precedence = struct(length("rule"), "verdict", "rule")
    best_match = F.max(when(is_match, precedence)).alias("winner")
    classified_df = expand_duplicates(
        candidates_df.groupBy(*urls_df.columns).agg(best_match)
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return classified_df.select(
        "page_id", "host", "path", "winner.rule", verdict, "url"
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Compile each distinct rule and index it by its ``token`` that occurs in the fewest ``pages``."""
    rule_tokens_df = store(_compile_rules(rules), "rule-tokens")
    distinct_tokens_df = store(
        rule_tokens_df.select("token").distinct(), "wanted-tokens"
    )
    url_tokens_df = _explode_tokens(_with_host_and_path(pages.select("url")))
    token_counts_df = (
        join_lookup_table(url_tokens_df, distinct_tokens_df, ["token"], "left_semi")
        .groupBy("token")
        .count()
    )
    joined_df = join_lookup_table(
        rule_tokens_df, store(token_counts_df, "token-counts"), ["token"], "left"
    )

    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    grouped_by_rule = joined_df.groupBy(
        "rule", "verdict", "host_pattern", "path_pattern"
    )
    return store(
        grouped_by_rule.agg(F.min(sort_key)["token"].alias("token")), "rule-index"
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    return pages.withColumns({"host": lower_ascii(host), "path": path})


def _tokenize_url(host: Column, path: Column, pattern: str) -> Column:
    """Return a URL's distinct tokens. A slash prefix distinguishes path tokens from host tokens."""
    host_tokens, path_tokens = (
        regexp_extract_all(part, lit(pattern), 0) for part in (host, path)
    )
    prefixed_path_tokens = transform(path_tokens, lambda token: concat(lit("/"), token))
    return array_distinct(
        concat(host_tokens, prefixed_path_tokens, array(lit(_MATCH_ALL_TOKEN)))
    )


def _explode_tokens(urls_df: DataFrame) -> DataFrame:
    return urls_df.withColumn(
        "token", explode(_tokenize_url(col("host"), col("path"), _TOKEN_PATTERN))
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile rules to regular expressions, with one row per rule and candidate index token."""
    host = lower_ascii(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    domain_pattern = concat(lit(r"(?s)(?:\A|\.)"), _wildcard_to_regex(host), lit(r"\z"))
    invalid_verdict_error = raise_error(
        lit(f"a rule's verdict must be one of {VERDICTS}")
    )
    verdict = when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(
        invalid_verdict_error
    )
    return rules.select(
        concat(host, path).alias("rule"),
        verdict.alias("verdict"),
        when(host == "", "").otherwise(domain_pattern).alias("host_pattern"),
        concat(lit(r"(?s)\A"), _wildcard_to_regex(path)).alias("path_pattern"),
        explode(
            _tokenize_url(host, concat(path, lit("*")), _WHOLE_TOKEN_PATTERN)
        ).alias("token"),
    )


def _wildcard_to_regex(pattern: Column) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", ".*")
