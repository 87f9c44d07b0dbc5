"""Round trips through archives and token shards."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.odd_rows import SCHEMA, documents
from zonemart.llm import token_grammar
from zonemart.llm.token_grammar import TextEncoder, compress_ids, encode_corpus
from zonemart.llm.warc import archive_pages, parse_record, read_archive, warc_record, write_archives


@pytest.fixture(scope="module")
def pages():
    """Made-up pages with equal, empty and missing payloads."""
    html = [f"<html><p>page {i % 40} {'wörds ' * (i % 40)}</p></html>" for i in range(90)]
    rows = [(i, f"http://example.com/{i}?a=b c\r\nX: y", text) for i, text in enumerate(html)]
    return [*rows, (200, None, None), (201, "http://example.com", ""), (202, "é", "x" * 99), (203, "u", "x" * 99), (None, "u", html[39])]


def test_archives_round_trip(spark, pages):
    _, records = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4))
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        first.setdefault(html, page_id)
    rows = {row.page_id: row for row in records.collect()}
    assert rows.keys() == {page_id for page_id, _, _ in pages}
    for page_id, _, html in pages:
        raw, row = (html or "").encode(), rows[page_id]
        again = len(raw) >= 100 and first[html] != page_id
        assert row.problem is None
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", first[html]) if again else ("response", None))
        assert row.payload == (None if again else raw)


def test_damaged_archives_are_reported(spark, pages, scratch):
    path = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), scratch).first().path
    local = path.removeprefix("file://")
    with open(local, "rb") as file:
        whole = file.read()
    cut = f"{scratch}/cut.warc.zst"
    with open(cut, "wb") as file:
        file.write(whole[:-5])
    records = list(read_archive(cut))
    assert records[-1]["problem"] == "frame is cut off"
    assert len(records) == len(pages)


def test_faulty_records_name_their_fault():
    page = {"page_id": 1, "url": "u", "payload": b"text", "digest": hashlib.sha256(b"text").hexdigest(), "refers_to": None}
    record = warc_record(page, "2024-01-01T00:00:00Z")
    assert parse_record(record)["problem"] is None
    assert parse_record(record.replace(b"text", b"tExt"))["problem"] == "payload differs from its digest"
    assert parse_record(record.replace(b"WARC-Date", b"Date"))["problem"] == "missing header: warc-date"
    assert parse_record(record[:-1])["problem"] == "block differs from its Content-Length"


def test_empty_page_table(spark):
    _, records = archive_pages(spark.createDataFrame([], "page_id long, url string, html string"))
    assert records.count() == 0


def test_grammar_restores_any_range():
    rng = np.random.default_rng(3)
    phrases = [rng.integers(0, 500, rng.integers(2, 12)) for _ in range(50)]
    ids = np.concatenate([phrases[i] for i in rng.integers(0, 50, 4000)] + [np.full(999, 7)]).astype(np.uint32)
    grammar = compress_ids(ids, 500)
    assert len(grammar.symbols) < len(ids) / 3
    assert (grammar.expand(grammar.symbols) == ids).all()
    for start, stop in [(0, 0), (0, 1), (5, 700), (len(ids) - 3, len(ids)), (1234, 1235)]:
        assert (grammar.ids(start, stop) == ids[start:stop]).all()


def test_long_repeated_passages_become_one_symbol():
    passage = np.arange(5000, dtype=np.uint32)
    ids = np.concatenate([np.append(passage, 5000 + i) for i in range(20)]).astype(np.uint32)
    grammar = compress_ids(ids, 6000)
    assert (grammar.expand(grammar.symbols) == ids).all()
    assert grammar.lengths.max() == 5000
    _, counts = np.unique(np.column_stack([grammar.symbols[:-1], grammar.symbols[1:]]), axis=0, return_counts=True)
    assert counts.max() < token_grammar.MIN_PAIRS


@pytest.mark.parametrize("shard_ids", [token_grammar.SHARD_IDS, 3000])
def test_token_ids_round_trip(spark, shard_ids, monkeypatch):
    monkeypatch.setattr(token_grammar, "SHARD_IDS", shard_ids)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = documents(4)
    rows += [(5000, "It's <|endoftext|> a b c\x1cd é Straße\tİSTANBUL ΣΑΣ 12345 …\r\n😀", *rows[0][2:])]
    result = {row.doc_id: tuple(row)[1:] for row in encode_corpus(spark.createDataFrame(rows, SCHEMA), path).collect()}
    start = 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert result[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_encode_as_whole_texts_do():
    # Random characters, made up for the test: marks, jamo, Devanagari, symbols and spaces.
    ranges = [(32, 127), (0xA0, 0x370), (0x900, 0x980), (0x1100, 0x1200), (0x1E00, 0x2100)]
    letters = [chr(c) for r in ranges for c in range(*r)] + [" "] * 500
    signs = [*"aàÉ'st 1.,-\t\n\x1c\u0301Σ", "<|endoftext|>", "<|ENDOFTEXT|>", "'re"]
    texts = ["", " ", *("".join(np.random.default_rng(i).choice(signs, 30)) for i in range(3000))]
    texts += [*("".join(np.random.default_rng(i).choice(letters, 60)) for i in range(500))]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    assert token_grammar.splits_words(tokenizer)
    assert TextEncoder(tokenizer, True).encode(texts) == TextEncoder(tokenizer, False).encode(texts)


def test_other_tokenizers_encode_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        assert not token_grammar.splits_words(file.read())


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert encode_corpus(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


