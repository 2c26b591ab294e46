"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = ["ka", "lo", "mi", "né", "ru", "sta", "ver", "ün", "th", "o"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words, weighted toward short ones."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3], [5, 3, 2], k=num_words)
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in with_defaults
    ]
    return create_df(spark, DOCUMENT_SCHEMA, with_lengths)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, blank and long texts, and duplicate rows and ids."""
    passage = random_text(1, 60)
    return [
        (1, passage, "en", "web"),
        (1, passage, "en", "web"),
        (2, None, None, None),
        (3, "", "en", "books"),
        (4, " \t\n\x0b\x0c\r ", "de", "web"),
        (5, "One", None, "books"),
        (6, "Two WORDS", "en", None),
        (
            7,
            f"{random_text(2, 30)}\n{passage}\u00a0É 日本語のテキスト 🙂\x00",
            "fr",
            "Ünï",
        ),
        (7, random_text(3, 90), "fr", "web"),
        (None, passage, "en", "web"),
        (None, random_text(4, 40), "en", None),
        (-8, random_text(5, 30_000), "en", "books"),
        (9, "x" * 20_000, "en", "web"),
        (2**62, "ab " * 3_000, "en", "web"),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and internal columns."""
    internal_columns = (
        "doc_order",
        "text_hash",
        "copies",
        "copy",
        "count",
        "row",
        "shard",
        "node",
        "_salt",
    )
    return df.withColumns({name: lit("clash") for name in (*internal_columns, *names)})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )


def expected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. ``edges`` are row index pairs."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in members} - {None}, default=None)
        for members in components
    ]
