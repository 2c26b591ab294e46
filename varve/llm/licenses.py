"""Detect the license of every file in a directory tree.

Headers, notices and license files are converted to sparse TF-IDF vectors of unigrams and bigrams,
then matched to templates by cosine similarity using a join on shared terms. A file that declares no
license inherits from the nearest enclosing folder that has a license file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from varve.llm.columns import let
from varve.llm.license_templates import TEMPLATE_SCHEMA, standard_templates
from varve.llm.tables import (
    count_duplicates,
    literal_table,
    join_lookup_table,
    expand_duplicates,
    store,
)
from varve.session import get_shuffle_partitions

# Reported for a license file that matches no template.
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:\A|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][\w-]*)?(?:\.(?:txt|md|rst))?\z"
)
# Only passages containing one of these keywords are compared with the templates.
_KEYWORD_PATTERN = r"(?i)licen[sc]|copyright|rights reserved|public domain|permission|redistribut|cc[ -]by|cc0"
_COMMENT_BLOCK = (
    r"(?m)^[ \t]*+/\*(?:[^*]++|\*(?!/))*+|^[ \t]*+<!--(?:[^-]++|-(?!->))*+"
    r"|(?:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++"
)
_PARAGRAPH_BREAK = r"\n[ \t\r]*\n"
# Split at terminal punctuation, at paragraph, docstring or comment boundaries, and before a line
# starting with a capitalized word. Over-splitting is harmless, as adjacent sentences are rejoined.
_SENTENCE_BREAK = (
    rf"[.!?](?!\w)|{_PARAGRAPH_BREAK}|\"{{3}}|'{{3}}|/\*|\*/|<!--|-->"
    r"|\n(?=[^\p{L}\n]*+\p{Lu}\p{Ll})"
)
# Words to keep on each side of a keyword, approximating one line when no punctuation delimits it.
_KEYWORD_CONTEXT_WORDS = 8
_TERM = r"\p{L}+|\d+(?:\.\d+)*+"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.6
) -> DataFrame:
    """Detect the license of each row in ``files`` (``doc_id``, ``path``, ``text``).

    Returns ``doc_id``, ``path``, the license ``declared`` in the file itself, the effective
    ``license``, its cosine ``similarity``, and the license file it was ``inherited_from``, if any.
    Pass ``templates`` (``license``, ``text``) to replace the standard templates.

    The full text is searched, regardless of line wrapping. If several passages reach
    ``min_similarity``, or a folder has several license files, the highest weighted term overlap
    wins; the similarity is that of the file's closest passage for that license. A license file
    with no match is reported as ``UNRECOGNIZED`` and overrides licenses from parent folders.

    Other files with null or empty text can still inherit a license; files with a null path cannot.
    Each input row yields one output row, even duplicates and null IDs. Other columns are ignored.
    """
    if templates is None:
        templates = literal_table(
            files.sparkSession, TEMPLATE_SCHEMA, standard_templates()
        )
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    annotated_files = files.select(
        "doc_id",
        "path",
        xxhash64("text").alias("text_hash"),
        is_license_file.alias("is_license_file"),
        when(col("text").rlike(_KEYWORD_PATTERN), col("text")).alias("text"),
    )
    unique_files = store(count_duplicates(annotated_files), "files")
    source_key = md5("text").alias("source")
    texts = unique_files.select("text").dropna().distinct().select(source_key, "text")
    matches = store(
        _find_declared_licenses(texts, templates, min_similarity), "declarations"
    )

    joined = join_lookup_table(
        unique_files.select("*", source_key).drop("text"), matches, ["source"], "left"
    )
    fallback_match = when(
        col("is_license_file"), _match_struct(lit(0.0), lit(None), lit(UNRECOGNIZED))
    )
    declarations = joined.drop("source").withColumn(
        "match", coalesce("match", fallback_match)
    )
    return _inherit_folder_licenses(store(declarations, "declared"))


def _find_declared_licenses(
    texts: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` for each ``source`` text with a passage that matches a template."""
    index = _build_template_index(templates)
    repartitioned = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "source"
    )
    candidates = repartitioned.select(
        "source", explode(_candidate_passages(col("text"))).alias("text")
    )
    passages = store(
        candidates.union(_sentence_windows(repartitioned, templates, index)), "passages"
    )
    matches = store(
        _match_templates(passages.select("text").distinct(), index, min_similarity),
        "matches",
    )
    passage_keys = passages.select("source", md5("text").alias("passage"))
    best_match = _match_struct(
        F.max("match.overlap"), F.max("match.similarity"), col("license")
    )
    return (
        join_lookup_table(passage_keys, matches, ["passage"], "inner")
        .withColumn("license", col("match.license"))
        .groupBy("source", "license")
        .agg(best_match.alias("match"))
        .groupBy("source")
        .agg(F.max("match").alias("match"))
    )


def _candidate_passages(text: Column) -> Column:
    """Return the full text plus each keyword's line, comment block, paragraph and nearby words."""

    def extract_keyword_contexts(words: Column) -> Column:
        def extract_context(word: Column, position: Column) -> Column:
            start = greatest(position - _KEYWORD_CONTEXT_WORDS, lit(0))
            context = F.slice(
                words, start + 1, position - start + _KEYWORD_CONTEXT_WORDS + 1
            )
            is_keyword = concat_ws(" ", word, get(words, position + 1)).rlike(
                _KEYWORD_PATTERN
            )
            return when(is_keyword, array_join(context, " "))

        return transform(words, extract_context)

    passages = concat(
        array(text),
        split(text, "\n"),
        regexp_extract_all(text, lit(_COMMENT_BLOCK), 0),
        split(text, _PARAGRAPH_BREAK),
        let(split(text, r"\s+"), extract_keyword_contexts),
    )
    return array_distinct(
        F.filter(passages, lambda passage: passage.rlike(_KEYWORD_PATTERN))
    )


def _sentence_windows(
    texts: DataFrame, templates: DataFrame, index: DataFrame
) -> DataFrame:
    """Return windows of consecutive sentences around each keyword, which may span paragraphs.

    A window starts and ends with a sentence containing a keyword or a template bigram. It can be
    up to twice as long as the longest template, to allow for filled-in names and numbers.
    """
    template_bigrams = [
        row.term
        for row in index.select("term").where(col("term").contains(" ")).collect()
    ]
    max_template_words = (
        templates.agg(F.max(size(_tokenize(col("text"))))).first()[0] or 0
    )
    sentence = col("sentence")
    word_count = size("words")
    has_template_bigram = exists(
        _bigrams(col("words")), lambda bigram: bigram.isin(template_bigrams)
    )
    cumulative_window = Window.partitionBy("source").orderBy("number")
    lookahead_window = (
        Window.partitionBy("source")
        .orderBy("offset")
        .rangeBetween(0, 2 * max_template_words)
    )
    return (
        texts.select(
            "source",
            posexplode(split("text", _SENTENCE_BREAK)).alias("number", "sentence"),
        )
        .withColumn("words", _tokenize(sentence))
        .where(word_count > 0)
        .withColumns(
            {
                "size": word_count,
                "is_edge": sentence.rlike(_KEYWORD_PATTERN) | has_template_bigram,
            }
        )
        .withColumn("offset", F.sum("size").over(cumulative_window) - col("size"))
        .withColumn(
            "run", collect_list(struct("sentence", "is_edge")).over(lookahead_window)
        )
        .withColumn(
            "has_cue", F.max(sentence.rlike(_KEYWORD_PATTERN)).over(lookahead_window)
        )
        .where("is_edge AND has_cue")
        .select(
            "source", "run.sentence", posexplode("run.is_edge").alias("last", "ends")
        )
        .where("ends")
        .select(
            "source",
            array_join(F.slice(sentence, 1, col("last") + 1), " ").alias("text"),
        )
        .where(col("text").rlike(_KEYWORD_PATTERN))
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    bigrams = zip_with(
        words, next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    return array_compact(bigrams)


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear ``tf`` of each unigram and bigram, partitioned by ``keys``."""
    terms = let(_tokenize(col("text")), lambda words: concat(words, _bigrams(words)))
    exploded_terms = texts.repartition(*keys).select(
        *keys, explode(terms).alias("term")
    )
    return exploded_terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_index(templates: DataFrame) -> DataFrame:
    """Build an inverted index of each term's ``idf`` across licenses and its weight per template."""
    valid_templates = templates.select("license", "text").dropna().distinct()
    license_count = valid_templates.select("license").distinct().count()
    terms = _term_frequencies(
        valid_templates.withColumn("template", md5("text")), "license", "template"
    )
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("license", "template")))
    postings = (
        terms.withColumn("idf", 1 + log(license_count / doc_frequency))
        .withColumn(
            "posting", struct("license", "template", (weight / norm).alias("unit"))
        )
        .groupBy("term", "idf")
        .agg(collect_list("posting").alias("postings"))
    )
    return store(postings, "template-index")


def _match_templates(
    passages: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best template match for each ``passage`` that reaches ``min_similarity``.

    Out-of-vocabulary terms, such as a copyright holder's name, get the minimum IDF.
    """
    terms = _term_frequencies(passages.withColumn("passage", md5("text")), "passage")
    weight = col("tf") * coalesce("idf", lit(1.0))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("passage")))
    scores = (
        join_lookup_table(terms, index, ["term"], "left")
        .select("passage", weight.alias("weight"), norm.alias("length"), "postings")
        .select("passage", "weight", "length", inline("postings"))
        .groupBy("passage", "length", "license", "template")
        .agg(F.round(F.sum(col("weight") * col("unit")), 9).alias("overlap"))
        .withColumn("similarity", F.round(col("overlap") / col("length"), 6))
        .where(col("similarity") >= min_similarity)
    )
    match = _match_struct(col("overlap"), col("similarity"), col("license"))
    return scores.groupBy("passage").agg(F.max(match).alias("match"))


def _match_struct(overlap: Column, similarity: Column, license_id: Column) -> Column:
    """Build a match struct that sorts by ``overlap``, the passage's projection onto the template."""
    return struct(
        overlap.alias("overlap"),
        similarity.cast("double").alias("similarity"),
        license_id.alias("license"),
    )


def _inherit_folder_licenses(files: DataFrame) -> DataFrame:
    """Fill in undeclared licenses from the nearest enclosing folder that has a license file."""
    file_depth = size(split("path", "/")) - 1
    folder = expr("substring_index(path, '/', depth)").alias("folder")
    license_files = files.where("is_license_file").withColumn("depth", file_depth)
    folder_licenses = license_files.groupBy(folder).agg(
        F.max(struct("match", "path")).alias("above")
    )

    depths = when(col("match").isNull(), sequence(lit(0), greatest(file_depth, lit(0))))
    ancestors = files.withColumn("depth", explode_outer(depths)).select("*", folder)
    joined = join_lookup_table(
        ancestors, store(folder_licenses, "licensed-folders"), ["folder"], "left"
    )
    nearest_license = max_by("above", when(col("above").isNotNull(), col("depth")))
    resolved = expand_duplicates(
        joined.groupBy(*files.columns).agg(nearest_license.alias("above"))
    )
    effective_match = coalesce("match", "above.match")
    return resolved.select(
        "doc_id",
        "path",
        col("match.license").alias("declared"),
        effective_match["license"].alias("license"),
        effective_match["similarity"].alias("similarity"),
        col("above.path").alias("inherited_from"),
    )
