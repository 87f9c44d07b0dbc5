"""Finding benchmark passages in documents with one Aho-Corasick automaton.

A passage is ten consecutive words of a benchmark item, or the whole item if it has fewer.
The automaton holds every item once, cut into pieces of five words: ten consecutive words
always hold a whole piece. A document is scanned once; where a piece occurs, the match is
extended word by word, and runs of at least ten words are reported with their place in the
original text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemart.llm.tables import map_texts, text_key

WINDOW_WORDS = 10
PIECE_WORDS = 5
# Benchmark text in one automaton. A larger benchmark is scanned in several passes.
BLOCK_BYTES = 4 * 1024 * 1024

# Words are runs of 0-9, a-z and all bytes beyond ASCII; A-Z become a-z, other bytes a blank.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256))

PASSAGES = "array<struct<item_id:string,from_word:int,to_word:int,from_byte:int,to_byte:int>>"

# The automaton that this Python worker built last, by the digest of its items.
_built: dict[str, ahocorasick.Automaton] = {}


class PassageFinder:
    """Finds passages of the given (item_id, text) rows; built once in every Python worker."""

    def __init__(self, items: list[tuple[str | None, str]]):
        folded = [(item_id, text.encode("utf-8", "replace").translate(FOLD).split()) for item_id, text in items]
        self.items = [(item_id, words) for item_id, words in folded if words]
        self.digest = hashlib.sha256(repr(self.items).encode()).hexdigest()

    def automaton(self) -> ahocorasick.Automaton:
        if self.digest not in _built:
            pieces = defaultdict(list)
            for number, (_, words) in enumerate(self.items):
                length = len(words) if len(words) < WINDOW_WORDS else PIECE_WORDS
                for start in range(0, len(words) - length + 1, length):
                    pieces[b" ".join(words[start : start + length])].append((number, start, length))
            automaton = ahocorasick.Automaton()
            for piece, places in pieces.items():
                automaton.add_word(f" {piece.decode('latin-1')} ", places)
            automaton.make_automaton()
            _built.clear()
            _built[self.digest] = automaton
        return _built[self.digest]

    def find(self, text: str | None) -> tuple[int, list[dict]]:
        """Number of words of text and the passages in it, by their place."""
        raw = (text or "").encode("utf-8", "replace")
        words = raw.translate(FOLD).split()
        if not words or not self.items:
            return len(words), []
        line = f" {b' '.join(words).decode('latin-1')} "
        runs, reached, blanks = set(), {}, None
        for end, places in self.automaton().iter(line):
            if blanks is None:
                blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
            after = int(np.searchsorted(blanks, end))
            for number, start, length in places:
                item = self.items[number][1]
                shift = after - length - start
                if after <= reached.get((number, shift), 0):
                    continue
                low, high = after - length, after
                while low > max(0, shift) and words[low - 1] == item[low - 1 - shift]:
                    low -= 1
                while high < min(len(words), shift + len(item)) and words[high] == item[high - shift]:
                    high += 1
                reached[number, shift] = high
                if high - low >= min(WINDOW_WORDS, len(item)):
                    runs.add((low, high, number))
        if not runs:
            return len(words), []
        inside = np.frombuffer(b" " + raw.translate(FOLD) + b" ", np.uint8) != 32
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        return len(words), [
            {
                "item_id": self.items[number][0],
                "from_word": low,
                "to_word": high,
                "from_byte": int(starts[low]),
                "to_byte": int(ends[high - 1]),
            }
            for low, high, number in sorted(runs)
        ]


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in every document: (doc_id, n_words, passages), one row each.

    passages lists (item_id as text, from_word, to_word, from_byte, to_byte), word numbers
    and UTF-8 offsets in the original text, ends exclusive. Only doc_id and text, item_id and
    text are read. Null texts have no words; items without words match nothing; equal items
    are all reported; an item without id is reported with a null id. An empty benchmark
    leaves every list empty.

    The benchmark is measured first. It goes to the tasks in blocks of about BLOCK_BYTES,
    normally one; with more, each block is a pass over the documents and the lists are joined.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-n_bytes // BLOCK_BYTES) or 1

    def scan(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        finder = PassageFinder(sorted(((row.item_id, row.text) for row in rows), key=repr))

        def find(texts: pa.Array) -> list[list]:
            found = [finder.find(text.as_py()) for text in texts]
            return [[n for n, _ in found], [passages for _, passages in found]]

        keyed = docs.select("doc_id", "text", text_key().alias("text_key"))
        return map_texts(keyed, f"n_words bigint, passages {PASSAGES}", find, keep=("doc_id", "text_key"))

    if n_blocks == 1:
        return scan(0).drop("text_key")
    passes = reduce(DataFrame.unionByName, [scan(block) for block in range(n_blocks)])
    return (
        passes.groupBy("doc_id", "text_key", "n_words")
        .agg((F.count("*") / n_blocks).cast("int").alias("n"), F.flatten(F.collect_set("passages")).alias("passages"))
        .select("doc_id", "n_words", "passages", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .select("doc_id", "n_words", "passages")
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How far each document repeats the benchmark: find_passages with summary columns.

    Adds n_hit (words inside any passage), items (the ids found, sorted as text),
    n_items and contaminated.
    """
    words = F.flatten(F.transform("passages", lambda p: F.sequence(p["from_word"], p["to_word"] - 1)))
    items = F.array_sort(F.array_distinct(F.filter("passages.item_id", lambda i: i.isNotNull())))
    return (
        find_passages(docs, benchmark)
        .withColumn("n_hit", F.size(F.array_distinct(words)).cast("long"))
        .withColumn("items", items)
        .withColumn("n_items", F.size("items").cast("long"))
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
