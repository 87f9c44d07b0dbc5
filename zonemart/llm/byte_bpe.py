"""Byte-level BPE: texts to token ids with character offsets, and ids back to the exact bytes.

A vocabulary is a file of ranks, one token a line: its bytes in base64, then its id, which is
also its priority when pairs merge. The tokenizers library spells every byte as one printable
character, so the ranks are turned into its spelling, and decoding turns the spelling back.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from zonemart.llm.hashing import text_bytes
from zonemart.llm.tables import map_texts, ship_package

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
ONE_WORD = re.compile(f" ?[{LETTERS}]+")
# Parts of a text that encode as they do together. Tokens never cross the end of a run of
# letters, nor a place where white space follows anything else.
PARTS = re.compile(
    rf" ?[{LETTERS}]++(?=[\x00-\x7F]|\Z)"
    rf"|.+?(?:(?<=\S)(?=[ \n])|(?<=[{LETTERS}])(?=[\x00-\x40\x5B-\x60\x7B-\x7F])|\Z)",
    re.DOTALL,
)
# Parts whose ids a Python worker remembers.
PART_CACHE = 400_000
# Texts whose new parts are encoded together.
TEXTS_AT_ONCE = 50
# Rows whose ids and starts a task holds before it passes them on.
ROWS_AT_ONCE = 1_000

TOKENS = "ids array<int>, starts array<int>"


def byte_characters() -> list[str]:
    """The character that spells each byte: itself if visible in Latin-1, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def byte_level_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges two tokens whenever their bytes together are one, lowest rank first."""
    characters = byte_characters()
    spelled = {token: "".join(characters[byte] for byte in token) for token in ranks}
    merges = [
        (spelled[token[:i]], spelled[token[i:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    vocabulary = {spelled[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class Codec:
    """Encodes texts and decodes ids with one byte-level tokenizer."""

    def __init__(self, tokenizer_json: str):
        # A task encodes on its own core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        characters = byte_characters()
        self.blank = characters[ord(" ")]
        self.spelling = str.maketrans(dict(enumerate(characters)))
        byte_of = {character: byte for byte, character in enumerate(characters)}
        vocabulary = self.tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            token_bytes[number] = bytes(map(byte_of.__getitem__, token))
        self.lengths = np.array([len(token) for token in token_bytes], np.int64)
        # The bytes of all tokens, and where those of each token start.
        self.token_bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.token_starts = np.cumsum(self.lengths) - self.lengths
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of new parts; a single word needs no further cutting."""
        words = [part for part in parts if ONE_WORD.fullmatch(part)]
        for word in words:
            # ASCII letters spell themselves.
            spelled = word.replace(" ", self.blank) if word.isascii() else word.encode().decode("latin-1").translate(self.spelling)
            tokens = self.model.tokenize(spelled)
            self.known[word] = np.array([token.id for token in tokens], np.int32).tobytes()
        others = list(parts.difference(words))
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[part] = np.array(found.ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = []
        for some in batched(texts, TEXTS_AT_ONCE):
            split = [PARTS.findall(text) for text in some]
            if len(self.known) > PART_CACHE:
                self.known = {}
            self._learn(set().union(*split).difference(self.known))
            encoded += [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32) for parts in split]
        return encoded

    def starts(self, ids: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The character of text (its UTF-8 bytes) in which each token starts."""
        first_byte = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        return (np.cumsum((text & 0xC0) != 0x80) - 1)[first_byte].astype(np.int32)

    def decode(self, ids: Sequence[int]) -> bytes:
        ids = np.asarray(ids, np.int64)
        lengths = self.lengths[ids]
        shift = self.token_starts[ids] - (np.cumsum(lengths) - lengths)
        at = np.repeat(shift, lengths)
        at += np.arange(len(at))
        return self.token_bytes[at].tobytes()

    def whole_characters(self, ids: Sequence[int]) -> str:
        """The text of any run of tokens, without characters of which it has only some bytes."""
        return self.decode(ids).decode("utf-8", "ignore")


# The codec of this Python worker, by tokenizer.
_codecs: dict[int, Codec] = {}


def codec(tokenizer_json: str) -> Codec:
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _codecs:
        _codecs[key] = Codec(tokenizer_json)
    return _codecs[key]


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, ids, starts) for every row of docs: token ids and the characters they start in.

    Tokens that split a character all start in it. A null or empty text has no tokens; repeated
    rows and null ids are kept; other columns are ignored.
    """
    tokenizer_json = tokenizer.to_str()

    def score(texts: pa.Array) -> list[list]:
        own = codec(tokenizer_json)
        ids = own.encode([text or "" for text in texts.to_pylist()])
        return [ids, [own.starts(i, text) for i, text in zip(ids, text_bytes(texts), strict=True)]]

    return map_texts(docs, TOKENS, score, at_once=ROWS_AT_ONCE)


def decode_ids(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that the ids of each row stand for; null ids are none."""
    tokenizer_json = tokenizer.to_str()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_json)
        for batch in batches:
            decoded = [own.decode(row.values.to_numpy(zero_copy_only=False) if row.is_valid else []) for row in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    ship_package(encoded.sparkSession)
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("decoded", BinaryType())]))
