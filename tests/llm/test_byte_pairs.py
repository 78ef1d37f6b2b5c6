"""Tests for byte-level BPE, using a regular expression and tiktoken as references."""

import hashlib
import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from caremarts.llm import jobs
from caremarts.llm.byte_pairs import decode, encode
from caremarts.llm.corpus import read_table
from caremarts.llm.pretokenize import find_piece_boundaries
from caremarts.llm.text_arrays import CharacterBuffer
from tests.comparison import assert_rows
from tests.llm.brute_force import SPLIT_PATTERN, build_reference_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_column,
    documents,
    make_edge_case_documents,
)
from tests.tables import create_df

EDGE_CASE_CHARS = "'''   strevmldSA7²!.\n\t\r\x1c\x85\xa0\u2003\0é漢😀\u0301"


@pytest.fixture(scope="module")
def tokenizer():
    return build_reference_tokenizer()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), max_size=6))
def test_pretokenization_matches_split_pattern(texts):
    char_buffer = CharacterBuffer(pa.array(texts, pa.string()))
    expected = [piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)]
    assert (
        char_buffer.slices(find_piece_boundaries(char_buffer)).to_pylist() == expected
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(0, 60))) for _ in range(3000)
    ]
    texts += [
        "we'll say they're <|endoftext|>",
        "a" * 20_001,
        "ab" * 5_000,
        " " * 9_999 + "x",
    ]
    code_points = [*range(0, 0xD800), *range(0xE000, 0x110000, 13)]
    texts.append("".join(f"{chr(code_point)}'s" for code_point in code_points))
    for row in decode(encode(documents(spark, texts))).collect():
        assert row.ids == tokenizer.encode_ordinary(row.text)
        assert row.decoded == row.text.encode()
        token_bytes = [
            row.decoded[start:end]
            for start, end in zip(row.offsets, [*row.offsets[1:], None])
        ]
        assert token_bytes == tokenizer.decode_tokens_bytes(row.ids)


def test_unknown_ids_decode_to_null(spark):
    token_ids = [[64, 65], [], None, [64, None], [-1], [50_256], [127]]
    decoded = decode(
        create_df(spark, enumerate(token_ids), "doc_id long, ids array<int>")
    )
    assert collect_column(decoded, "decoded") == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


def test_handles_edge_case_documents(spark, tokenizer):
    docs = make_edge_case_documents(spark)
    result = decode(encode(docs))
    assert result.columns == docs.columns
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    expected = [
        (doc_id, tokenizer.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_rows(result["doc_id", "ids", "decoded"], expected)


def test_token_digests_job_hashes_ids_and_text(spark, small_dir, tokenizer):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in read_table(spark, small_dir, "documents").collect():
        ids = tokenizer.encode_ordinary(doc.text)
        expected.append(
            (
                doc.doc_id,
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(doc.text),
            )
        )
    assert_rows(jobs.token_digests(spark, small_dir), expected)
