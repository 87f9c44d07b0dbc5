"""Token ids in grammar-compressed files with random access.

Texts are encoded in ascending doc_id order and every document ends with an end id. Each
shard file is compressed by recursive pairing: frequent pairs of neighbouring ids become new
symbols, again and again. The file keeps the rules and the length each symbol expands to, so
any range of ids can be decoded without the rest.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonemart.llm.byte_bpe import byte_characters
from zonemart.llm.files import new_file, open_file
from zonemart.llm.tables import ship_package, stored, text_key
from zonemart.session import new_run_dir

MAGIC = b"TGR1"
SYMBOL_BYTES = 3
# Ids in one shard file, about; a document is never split.
SHARD_IDS = 2_000_000
# A pair becomes a rule when it occurs this often; a rule takes as much room as four ids.
MIN_PAIRS = 8
# Pairs are counted in 2 ** SLOT_BITS hash slots first.
SLOT_BITS = 20
# How a tokenizer with words for units cuts a text.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS = "a-zß-öø-ÿ"
ONE_WORD = re.compile(f"[{LETTERS}]+")
# Parts of a lower-case text that encode as they do together. No token crosses the end of a run
# of letters, nor white space.
PARTS = re.compile(
    rf"[ \n]*+([{LETTERS}]++(?=[\x00-\x7F]|\Z)"
    rf"|.+?(?:(?<=\S)(?=[ \n])|(?<=[{LETTERS}])(?=[\x00-\x60\x7B-\x7F])|\Z))",
    re.DOTALL,
)
# Words and parts whose ids a Python worker remembers.
WORD_CACHE, PART_CACHE = 1_000_000, 600_000
# Texts encoded together.
TEXTS_AT_ONCE = 50

SHARDS = "part int, shard int, path string, n_ids bigint, n_documents bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


@dataclass
class Grammar:
    """ids = the expansion of symbols. Symbol first_rule + i stands for the pair rules[i]."""

    symbols: np.ndarray
    first_rule: int
    rules: np.ndarray  # (n, 2)
    lengths: np.ndarray  # ids that rules[i] expands to

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that symbols stand for: every rule is expanded once and then copied."""
        at = np.flatnonzero(symbols >= self.first_rule)
        if not len(at):
            return symbols
        used = np.unique(symbols[at])
        ids = self._unrolled(used)
        ends = np.cumsum(self.lengths[used - self.first_rule])
        wide = np.ones(len(symbols), np.int64)
        which = np.zeros(self.first_rule + len(self.rules), np.int64)
        which[used] = np.arange(len(used))
        which = which[symbols[at]]
        length = self.lengths[symbols[at] - self.first_rule]
        wide[at] = length
        out = np.repeat(symbols, wide)
        place = (np.cumsum(wide) - wide)[at]
        # Where each id of a rule's copies lies in out, less where it lies in ids.
        shift = np.repeat(place - (np.cumsum(length) - length), length)
        inner = np.arange(len(shift))
        out[inner + shift] = ids[inner + np.repeat(ends[which] - np.cumsum(length), length)]
        return out

    def _unrolled(self, symbols: np.ndarray) -> np.ndarray:
        while len(at := np.flatnonzero(symbols >= self.first_rule)):
            wide = np.ones(len(symbols), np.int64)
            wide[at] = 2
            place = np.cumsum(wide) - wide
            out = np.empty(int(wide.sum()), np.uint32)
            out[place] = symbols
            pairs = self.rules[symbols[at] - self.first_rule]
            out[place[at]], out[place[at] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = out
        return symbols

    def symbol_starts(self) -> np.ndarray:
        """The id offset at which each symbol starts, and the total at the end."""
        wide = np.ones(len(self.symbols), np.int64)
        rule = self.symbols >= self.first_rule
        wide[rule] = self.lengths[self.symbols[rule] - self.first_rule]
        return np.concatenate(([0], np.cumsum(wide)))

    def ids(self, start: int, stop: int, starts: np.ndarray | None = None) -> np.ndarray:
        """Ids from start up to stop, decoding only the symbols that cover them."""
        starts = self.symbol_starts() if starts is None else starts
        low = int(np.searchsorted(starts, start, "right")) - 1
        high = int(np.searchsorted(starts, stop, "left"))
        part = self.expand(self.symbols[low:high])
        return part[start - starts[low] : stop - starts[low]]


def _slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def compress_ids(ids: np.ndarray, vocabulary: int) -> Grammar:
    """Replace frequent neighbouring pairs by new symbols until no pair occurs MIN_PAIRS times.

    A round counts all pairs and makes a rule of every frequent one. Where chosen pairs
    overlap, every second one of the chain is replaced. Where frequent pairs share a hash slot,
    one of them is replaced and the others wait for the next round. It also ends when a round
    has more new rules than SYMBOL_BYTES can still number.

    A pair that was rare stays rare, so later rounds count only pairs with a new symbol and
    those that waited.
    """
    symbols = ids.astype(np.uint32)
    first_rule = max(vocabulary, int(ids.max()) + 1 if len(ids) else 0)
    rules, lengths = np.empty((0, 2), np.uint32), np.empty(0, np.int64)
    counted = np.arange(max(0, len(symbols) - 1))
    while True:
        pairs = (symbols[counted].astype(np.uint64) << np.uint64(32)) | symbols[counted + 1]
        slots = _slots(pairs)
        often = (np.bincount(slots, minlength=1 << SLOT_BITS) >= MIN_PAIRS)[slots]
        maybe, pairs, slots = counted[often], pairs[often], slots[often]
        ordered = np.sort(pairs)
        first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
        found = ordered[first[np.diff(first, append=len(ordered)) >= MIN_PAIRS]]
        if not len(found) or len(found) > (1 << 8 * SYMBOL_BYTES) - first_rule - len(rules):
            break
        rule_of_slot = np.zeros(1 << SLOT_BITS, np.int64)
        rule_of_slot[_slots(found)] = np.arange(len(found))
        rule = rule_of_slot[slots]
        hit = found[rule] == pairs
        at, new = maybe[hit], rule[hit] + first_rule + len(rules)
        fresh = np.concatenate(([True], np.diff(at) > 1))
        chain_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        chosen = (np.arange(len(at)) - chain_start) % 2 == 0
        at, new = at[chosen], new[chosen]
        added = np.column_stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)]).astype(np.uint32)
        width = np.concatenate([np.ones(first_rule, np.int64), lengths])
        lengths = np.concatenate([lengths, width[added[:, 0]] + width[added[:, 1]]])
        rules = np.concatenate([rules, added])
        symbols[at] = new
        keep, again = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
        keep[at + 1] = False
        waits = np.bincount(_slots(found), minlength=1 << SLOT_BITS) > 1
        again[maybe[hit | waits[slots]]] = again[at] = True
        # The pair that ends in a new symbol starts one place before it, or two where that place is gone.
        again[np.maximum(at - 1, 0)] = again[np.maximum(at - 2, 0)] = True
        symbols, again = symbols[keep], again[keep]
        counted = np.flatnonzero(again[:-1])
    return Grammar(symbols, first_rule, rules, lengths)


def write_shard(stream: pa.NativeFile, grammar: Grammar, doc_ids: np.ndarray, has_id: np.ndarray, starts: np.ndarray) -> None:
    """The file: counts, document ids and starts, rules, expansion lengths, then 3-byte symbols."""
    counts = (len(doc_ids), grammar.first_rule, len(grammar.rules), len(grammar.symbols))
    stream.write(MAGIC + struct.pack("<4Q", *counts))
    for values, kind in (
        (doc_ids, "<i8"),
        (has_id, "u1"),
        (starts, "<u8"),
        (grammar.rules, "<u4"),
        (grammar.lengths, "<u4"),
    ):
        stream.write(np.ascontiguousarray(values, kind).tobytes())
    stream.write(np.ascontiguousarray(grammar.symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :SYMBOL_BYTES]).tobytes())


def read_shard(path: str) -> tuple[Grammar, np.ndarray, np.ndarray, np.ndarray]:
    """Grammar, document ids, which of them are not null, and the id offsets at which documents start."""
    with open_file(path) as stream:
        if stream.read(4) != MAGIC:
            raise ValueError(f"not a token shard: {path}")
        n_docs, first_rule, n_rules, n_symbols = struct.unpack("<4Q", stream.read(32))

        def array(kind: str, n: int) -> np.ndarray:
            return np.frombuffer(stream.read(n * np.dtype(kind).itemsize), kind)

        doc_ids, has_id, starts = array("<i8", n_docs), array("u1", n_docs), array("<u8", n_docs + 1)
        rules, lengths = array("<u4", 2 * n_rules).reshape(-1, 2), array("<u4", n_rules).astype(np.int64)
        raw = np.zeros((n_symbols, 4), np.uint8)
        raw[:, :SYMBOL_BYTES] = array("u1", SYMBOL_BYTES * n_symbols).reshape(-1, SYMBOL_BYTES)
    return Grammar(raw.view("<u4").ravel(), first_rule, rules, lengths), doc_ids, has_id.astype(bool), starts.astype(np.int64)


def splits_words(tokenizer_json: str) -> bool:
    """Whether a tokenizer ignores case and white space and cuts texts into WORDS before it encodes them."""
    settings = json.loads(tokenizer_json)
    cut, spell = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}, {}])[:2]
    steps = [step["type"] for step in (settings["normalizer"] or {}).get("normalizers", [])]
    return cut.get("pattern") == {"Regex": WORDS} and spell.get("type") == "ByteLevel" and steps == ["NFC", "Replace", "Lowercase"]


class Remembered(dict):
    """Values that are made when they are first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.make(key)
        return value


class TextEncoder:
    """Ids of texts as little-endian 4-byte numbers.

    For a tokenizer that splits_words, by_word looks up the words between blanks. New ones are
    put together from their parts, of which each is encoded once.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.by_word = by_word
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.spelling = str.maketrans(dict(enumerate(byte_characters())))
        self.parts = Remembered(self._part)
        self.words = Remembered(lambda word: b"".join(map(self.parts.__getitem__, PARTS.findall(word))))

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _part(self, part: str) -> bytes:
        if not ONE_WORD.fullmatch(part):
            return self._whole([part])[0]
        # A single word needs no further cutting, and ASCII letters spell themselves.
        spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self.spelling)
        ids = [token.id for token in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._whole(texts)
        for remembered, most in ((self.words, WORD_CACHE), (self.parts, PART_CACHE)):
            if len(remembered) > most:
                remembered.clear()
        encoded = []
        for text in texts:
            lower = text.encode().lower().decode()
            # The names of special tokens hold letters and signs, which the parts would tear apart.
            if any(token in lower for token in self.special):
                encoded += self._whole([text])
            else:
                encoded.append(b"".join(map(self.words.__getitem__, lower.replace("\n", " ").split(" "))))
        return encoded


# The encoder of this Python worker, by tokenizer and mode.
_encoders: dict[tuple[int, bool], TextEncoder] = {}


def write_token_shards(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str, by_word: bool = False) -> DataFrame:
    """Encode all texts and write their ids below folder: one row per shard file, see SHARDS.

    Documents lie in ascending doc_id order (null first, equal ids in the order of a hash of
    their text) across (part, shard). A null text is empty and has the end id alone. Repeated
    rows are each written. Only doc_id and text are read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (zlib.crc32(tokenizer_json.encode()), by_word)
        if key not in _encoders:
            _encoders[key] = TextEncoder(tokenizer_json, by_word)
        encoder, end = _encoders[key], struct.pack("<I", end_id)
        part, shard, parts, doc_ids = TaskContext.get().partitionId(), 0, [], []
        size = 0

        def flush() -> pa.RecordBatch:
            starts = np.concatenate(([0], np.cumsum([len(p) // 4 for p in parts])))
            grammar = compress_ids(np.frombuffer(b"".join(parts), "<u4"), end_id + 1)
            path, stream = new_file(folder, ".tokens")
            with stream:
                write_shard(stream, grammar, np.array([i or 0 for i in doc_ids]), np.array([i is not None for i in doc_ids]), starts)
            row = {"part": part, "shard": shard, "path": path, "n_ids": int(starts[-1]), "n_documents": len(doc_ids)}
            return pa.RecordBatch.from_pylist([row], schema=_SHARDS_SCHEMA)

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                encoded = encoder.encode([text or "" for text in some.column("text").to_pylist()])
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoded, strict=True):
                    parts.append(ids + end)
                    doc_ids.append(doc_id)
                    size += len(parts[-1]) // 4
                    if size >= SHARD_IDS:
                        yield flush()
                        shard, parts, doc_ids, size = shard + 1, [], [], 0
        if parts:
            yield flush()

    ship_package(docs.sparkSession)
    in_order = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("text_key"))
        .repartitionByRange("doc_id", "text_key")
        .sortWithinPartitions("doc_id", "text_key")
        .select("doc_id", "text")
    )
    return stored(in_order.mapInArrow(write, SHARDS), "token_shards")


_SHARDS_SCHEMA = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()), ("n_ids", pa.int64()), ("n_documents", pa.int64())]
)


def read_documents(shards: DataFrame) -> DataFrame:
    """Every document of the shard files: (doc_id, start, n_tokens, ids_crc32).

    start counts the ids of all documents before it; ids_crc32 covers its ids, end id
    included, as little-endian 4-byte numbers.
    """
    before = F.sum("n_ids").over(Window.orderBy("part", "shard")) - F.col("n_ids")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist(), strict=True):
                grammar, doc_ids, has_id, starts = read_shard(path)
                ids = memoryview(grammar.expand(grammar.symbols).astype("<u4").tobytes())
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in pairwise(starts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64(), mask=~has_id), pa.array(base + starts[:-1]), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    ship_package(shards.sparkSession)
    placed = shards.select("path", before.alias("base"))
    return placed.repartition(max(1, shards.count())).mapInArrow(read, DOCUMENTS)


def encode_corpus(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents into a new folder and return read_documents of it."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = new_run_dir(docs.sparkSession, "llm/tokens")
    return read_documents(write_token_shards(docs, tokenizer_json, end_id, folder, splits_words(tokenizer_json)))
