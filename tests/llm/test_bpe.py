"""Tests for BPE encoding parity with tiktoken and for the encode/decode round trip."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.llm.corpus import documents, edge_case_documents, with_conflicting_columns
from tests.support import assert_same_rows, create_df
from varve.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode

# Whitespace, whitespace lookalikes, and the split pattern's other character classes.
TEXT_FRAGMENTS = [
    *" " * 6,
    *"\t\n\r\x0b\x1c\x1f\x85\xa0\x00",
    *map(chr, [0x301, 0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x3000, 0xFEFF]),
    *"aaae=.'’0٣²éß語の🙂",
    *["'s", "'ll", "'S", "the", "ing", "2024", "<|endoftext|>", "привет", "=" * 37],
]


def load_tiktoken_encoding(path):
    fields = Path(path).read_bytes().split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    rows = [
        *edge_case_documents(),
        *((n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 40))) for n in range(3000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids")
    encoded = encode(docs, Vocabulary.read(path)).collect()
    reference_encode = load_tiktoken_encoding(path).encode_ordinary
    assert_same_rows(
        [(row.doc_id, row.shard, *row.token_ids) for row in encoded],
        [(row[0], "clash", *reference_encode(row[1] or "")) for row in rows],
    )


def test_round_trip_preserves_bytes(spark, vocabulary):
    # The last text is deliberately invalid UTF-8.
    texts = [(row[1] or "").encode() for row in edge_case_documents()] + [
        b"a \xff\xe2\x82 b"
    ]
    docs = create_df(spark, "data binary", zip(texts)).withColumn(
        "text", col("data").cast("string")
    )
    decoded = decode(encode(docs, vocabulary, verify=True), vocabulary).select(
        "data", "decoded"
    )
    assert_same_rows(decoded, zip(texts, texts))


def test_decode_handles_null_and_unknown_ids(spark, vocabulary):
    token_ids_df = create_df(
        spark, "token_ids array<int>", zip([None, [], [0, None, 60_000]])
    )
    decoded_text = "!" + 2 * "\N{REPLACEMENT CHARACTER}"
    packed_ids = b"\0\0\0\0\xff\xff\xff\xff\x60\xea\0\0"
    expected = [(b"", b""), (b"", b""), (decoded_text.encode(), packed_ids)]
    assert_same_rows(decode(token_ids_df, vocabulary), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_encode_handles_empty_input(spark, vocabulary, rows):
    encoded = encode(documents(spark, rows), vocabulary)
    assert [row.token_ids for row in encoded.collect()] == [[]] * len(rows)
