"""Test that the backtracking encoder matches tiktoken's merge-based BPE and round-trips text."""

import hashlib
import random
import struct
import sys
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from countroom.llm.bpe import Tokenizer, decode, encode, token_round_trip, tokenize
from countroom.llm.corpus import read_table
from countroom.llm.pretokenizer import SPLIT_PATTERN
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import assert_same_rows


def make_tiktoken_encoder(tokenizer):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def merge(tokenizer):
    return make_tiktoken_encoder(tokenizer).encode_ordinary


def summary(reference_encode, text):
    ids = reference_encode(text or "")
    text_bytes = (text or "").encode()
    packed_ids = struct.pack(f"<{len(ids)}I", *ids)
    return (
        len(ids),
        hashlib.sha256(packed_ids).hexdigest(),
        hashlib.sha256(text_bytes).hexdigest(),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("'' \n\t　\x1c\x00strevmldS1²é中!") | st.text(), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, merge, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(merge, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_split_pattern_across_unicode(tokenizer, merge):
    code_points = [*range(0xD800), *range(0xE000, 0x33500), sys.maxunicode]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    assert tokenizer.encode(pa.array([text]))[0].as_py() == merge(text)


@pytest.mark.parametrize("seed", range(3))
def test_supports_ranks_out_of_merge_order(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(seq) for size in range(2, 6) for seq in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 35)
    tokenizer = Tokenizer({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(500)]
    expected = list(map(make_tiktoken_encoder(tokenizer).encode_ordinary, texts))
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        Tokenizer({b"a": 0})


def test_tokenize_handles_edge_cases_and_duplicate_rows(spark, tokenizer, merge):
    texts = [*EDGE_CASE_TEXTS, "a" * 100_000, "<|endoftext|>", "twice", "twice"]
    docs_df = documents(spark, texts, [None] * len(texts)).withColumnRenamed(
        "size", "n_tokens"
    )
    actual_df = tokenize(docs_df, tokenizer).select(
        "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert_same_rows(actual_df, [summary(merge, text) for text in texts])


def test_decode_round_trips_columns_and_returns_null_for_invalid_ids(spark, tokenizer):
    docs_df = documents(spark, ["naïve 😀", None])
    assert collect_by_doc_id(docs_df, decode(encode("text", tokenizer), tokenizer)) == [
        "naïve 😀".encode(),
        b"",
    ]
    assert tokenizer.decode(pa.array([None, [None], [-1], [1, 10**6]])).null_count == 4


def test_token_round_trip_on_sample_and_empty_tables(
    spark, sample_dir, empty_dir, merge
):
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = [(doc.doc_id, *summary(merge, doc.text)) for doc in docs]
    assert_same_rows(token_round_trip(spark, sample_dir), expected)
    assert token_round_trip(spark, empty_dir).collect() == []
