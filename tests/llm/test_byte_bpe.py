"""Byte-level token ids against tiktoken with the same ranks, and the way back."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.odd_rows import SCHEMA, documents
from zonemart.llm import byte_bpe
from zonemart.llm.byte_bpe import byte_level_tokenizer, codec, decode_ids, encode_texts, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters and strings made up to hit the rules of the split pattern.
PIECES = [*"aaabb   \n\n\t\r\x0b\x1c\x85\xa0'stréé×😀日本яñ1²4..,,--", "<|endoftext|>", " the", "'re", "'ll", " ", "ABC"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_random_texts(ranks, expected):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(5000)]
    own = codec(byte_level_tokenizer(ranks).to_str())
    assert [ids.tolist() for ids in own.encode(texts)] == [expected(text) for text in texts]


def test_rows_are_encoded_a_few_at_a_time(spark, ranks, expected, monkeypatch):
    monkeypatch.setattr(byte_bpe, "ROWS_AT_ONCE", 3)
    texts = [None, *(f"text {i} é" for i in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    result = {row.doc_id: row.ids for row in encode_texts(docs, byte_level_tokenizer(ranks)).collect()}
    assert result == {i: expected(text or "") for i, text in enumerate(texts)}


def test_documents_round_trip(spark, ranks, expected):
    rows = documents(6)
    rows += [(9000, "😀 naïve 日本語 <|endoftext|>", *rows[0][2:]), rows[0]]
    tokenizer = byte_level_tokenizer(ranks)
    encoded = encode_texts(spark.createDataFrame(rows, SCHEMA).withColumn("ids", F.lit(1)), tokenizer)
    result = sorted(((r.doc_id, r.ids, r.starts) for r in encoded.collect()), key=repr)
    decoded = sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in decode_ids(encoded, tokenizer).collect()), key=repr)
    texts = sorted(((doc_id, expected(text or ""), text or "") for doc_id, text, *_ in rows), key=repr)
    assert [row[:2] for row in result] == [row[:2] for row in texts]
    assert decoded == [(doc_id, ids, text.encode()) for doc_id, ids, text in texts]
    single = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).decode_single_token_bytes
    for (_, ids, starts), (_, _, text) in zip(result, texts, strict=True):
        at, character_of_byte = 0, [i for i, character in enumerate(text) for _ in character.encode()]
        for number, start in zip(ids, starts, strict=True):
            assert start == character_of_byte[at]
            at += len(single(number))


def test_split_characters(ranks):
    own = codec(byte_level_tokenizer(ranks).to_str())
    text = "a😀é"
    ids = own.encode([text])[0].tolist()
    assert len(ids) > len(text)
    for cut in range(len(ids) + 1):
        assert own.decode(ids[:cut]) + own.decode(ids[cut:]) == text.encode()
        assert text.startswith(own.whole_characters(ids[:cut]))
        assert text.endswith(own.whole_characters(ids[cut:]))


def test_no_documents(spark, ranks):
    tokenizer = byte_level_tokenizer(ranks)
    assert decode_ids(encode_texts(spark.createDataFrame([], "doc_id long, text string"), tokenizer), tokenizer).count() == 0
