"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import base64
import itertools
import os
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from leadtrail.llm import bpe, queries
from leadtrail.llm.pretokenize import piece_offsets
from leadtrail.llm.ragged import binary_to_numpy
from tests.comparison import assert_rows
from tests.llm.corpora import documents, sha256, read_stored_rows, with_clashing_columns

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(st.text("'' strevmld\n\t \x1cS1½.é😀", max_size=12), max_size=6)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_multilingual_tokenizer()


def encode_texts(tokenizer, texts):
    return tokenizer.encode(pa.array(texts, pa.string())).field("token_ids").to_pylist()


def test_round_trip_digests_match_tiktoken(spark, corpus, library):
    expected = []
    for doc_id, text in read_stored_rows(corpus):
        token_ids = library.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(text or ""),
            )
        )
    assert_rows(queries.token_round_trip(spark, corpus), expected)


@settings(max_examples=1500, deadline=None, database=None)
@given(TRICKY_TEXTS)
def test_pretokenization_matches_regex(texts):
    data, offsets = binary_to_numpy(pa.array(texts, pa.string()))
    spans = itertools.pairwise(piece_offsets(data, offsets))
    pieces = [data[start:end].tobytes().decode() for start, end in spans]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_code_point_classification_matches_tiktoken():
    pairs = [bytes([first, second]) for first in b"a1." for second in range(256)]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x34000), 0xE0001, 0x10FFFF])
    text = "".join(
        f"a{character}\n1{character}\n.{character}\n" for character in characters
    )
    assert encode_texts(bpe.Tokenizer(ranks), [text]) == [
        build_tiktoken_encoding(ranks).encode_ordinary(text)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(
        st.text("ab ", max_size=30) | st.text("ab", min_size=49, max_size=90),
        max_size=5,
    ),
)
def test_merges_respect_arbitrary_ranks_in_short_and_long_pieces(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    expected = list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))
    tokenizer = bpe.Tokenizer(ranks)
    assert encode_texts(tokenizer, texts) == expected
    assert encode_texts(tokenizer, texts) == expected, "from the cache"


def test_offsets_support_partial_decoding(spark, tokenizer):
    docs = with_clashing_columns(
        documents(spark, [(1, "Größe matters here"), (2, None)])
    )
    encoded_df = bpe.encode(docs, tokenizer)
    decoded_df = bpe.decode(encoded_df, tokenizer, bpe.tokens_between(7, 15))
    assert_rows(decoded_df.select("doc_id", "decoded"), [(1, b" matters"), (2, b"")])


def test_decode_skips_nulls_and_rejects_unknown_ids(spark):
    tokenizer = bpe.Tokenizer(BYTE_RANKS | {b"ab": 300})
    df = spark.sql("VALUES (array(300, NULL, 99)), (NULL) t(token_ids)")
    assert_rows(bpe.decode(df, tokenizer).select("decoded"), [(b"abc",), (b"",)])
    for unknown_id in (299, 301, -1):
        with pytest.raises(IndexError):
            tokenizer.decode(pa.array([[unknown_id]], pa.list_(pa.int32())))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError):
        bpe.Tokenizer({b"a": 0})
