"""Passages that follow themselves again and again, found as runs of words with a period.

A run is a stretch of consecutive words in which words `period` apart are equal, with no
smaller period, at least two periods long, and with no neighbouring word that continues it.

The suffixes of every prefix lie on one path of a suffix automaton's link tree. Appending a
word recolours that path with its position, by the access of a link-cut tree. Every segment
that had one colour before tells where its strings ended last: if that lies d words back and
a string of d words belongs to the segment, then the last 2 * d words are a square. Squares
with equal d at consecutive positions make up a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonemart.llm.hashing import text_bytes, word_hashes
from zonemart.llm.tables import map_texts

# Shortest run that is reported, in words.
MIN_WORDS = 12
# Words that repeat at the distance of the period in any run of MIN_WORDS or more.
GRAM = MIN_WORDS // 2
GRAM_WEIGHTS = np.array([0x9E3779B97F4A7C15 ** (i + 1) % 2**64 | 1 for i in range(GRAM)], np.uint64)

RUNS = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def link_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links, longest string lengths and the state of every prefix.

    States are numbered from 1, the root; 0 stands for none.
    """
    follow, link, length, prefixes = [{}, {}], [0, 0], [0, 0], []
    last = 1
    for word in words:
        state, at = len(link), last
        follow.append({})
        link.append(1)
        length.append(length[last] + 1)
        while at and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at:
            target = follow[at][word]
            if length[target] > length[at] + 1:
                copy = len(link)
                follow.append(follow[target].copy())
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at and follow[at].get(word) == target:
                    follow[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return link, length, prefixes


class ColouredPaths:
    """A link-cut tree whose preferred paths have one colour each: when they were last accessed.

    Every path is a splay tree ordered by depth; its root holds the colour, and its parent is
    the node above the path.
    """

    def __init__(self, parents: list[int]):
        self.parent = parents.copy()
        self.above, self.below, self.colour = ([0] * len(parents) for _ in range(3))

    def _rotate(self, node: int) -> None:
        parent, above, below = self.parent, self.above, self.below
        old = parent[node]
        top = parent[old]
        if above[old] == node:
            moved = above[old] = below[node]
            below[node] = old
        else:
            moved = below[old] = above[node]
            above[node] = old
        if moved:
            parent[moved] = old
        if above[top] == old:
            above[top] = node
        elif below[top] == old:
            below[top] = node
        else:
            self.colour[node] = self.colour[old]
        parent[old], parent[node] = node, top

    def _splay(self, node: int) -> None:
        parent, above, below = self.parent, self.above, self.below
        while (up := parent[node]) and (above[up] == node or below[up] == node):
            top = parent[up]
            if top and (above[top] == up or below[top] == up):
                self._rotate(up if (above[top] == up) == (above[up] == node) else node)
            self._rotate(node)

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Give the path from the root to node a colour; (lowest node, old colour) of its segments."""
        segments, lower = [], 0
        while node:
            self._splay(node)
            if cut := self.below[node]:
                self.colour[cut] = self.colour[node]
            segments.append((node, self.colour[node]))
            self.below[node] = lower
            lower, node = node, self.parent[node]
        self.colour[lower] = colour
        return segments


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of words, however short."""
    link, length, prefixes = link_tree(words)
    paths, latest, runs = ColouredPaths(link), {}, []
    for end, state in enumerate(prefixes, 1):
        segments = paths.access(state, end)
        tops = [length[node] for node, _ in segments[1:]] + [0]
        for (node, seen), shorter in zip(segments, tops, strict=True):
            period = end - seen
            if seen and shorter < period <= length[node]:
                run = latest.get(period)
                if run and run[1] == end - 1:
                    run[1] = end
                else:
                    latest[period] = run = [end - 2 * period, end, period]
                    runs.append(run)
    return [(start, end - start, period) for start, end, period in runs]


def repeating_stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that hold every run of MIN_WORDS or more, from the hashes of a text's words.

    Every word of such a run lies in GRAM words that the run repeats. So words outside repeated
    grams split a text, and what is left is split again until each stretch repeats within itself.
    """
    stretches, todo = [], [(0, len(hashes))]
    while todo:
        start, stop = todo.pop()
        n = stop - start - GRAM + 1
        if stop - start < MIN_WORDS:
            continue
        grams = sum(hashes[start + i : start + i + n] * weight for i, weight in enumerate(GRAM_WEIGHTS))
        ordered = np.sort(grams)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeated):
            continue
        places = np.searchsorted(repeated, grams).clip(max=len(repeated) - 1)
        change = np.zeros(stop - start + 1, np.int64)
        at = np.flatnonzero(repeated[places] == grams)
        change[at] += 1
        change[at + GRAM] -= 1
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False, append=False))
        found = [(start + a, start + b) for a, b in edges.reshape(-1, 2).tolist()]
        (stretches if found == [(start, stop)] else todo).extend(found)
    return sorted(stretches)


def text_runs(words: list[bytes], hashes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of MIN_WORDS or more, by start and period."""
    runs = []
    for start, stop in repeating_stretches(hashes):
        numbers: dict[bytes, int] = {}
        part = [numbers.setdefault(word, len(numbers)) for word in words[start:stop]]
        runs += [(start + a, n, period) for a, n, period in find_runs(part) if n >= MIN_WORDS]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, each run cut down to its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()])


def _score(texts: pa.Array) -> list[list]:
    counts, runs, kept = [], [], []
    for text in text_bytes(texts):
        words = text.tobytes().split()
        found = text_runs(words, word_hashes(text)) if len(words) >= MIN_WORDS else []
        counts.append(len(words))
        runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
        kept.append(collapse(words, found))
    return [counts, runs, pc.cast(pa.array(kept, pa.binary()), pa.string()).to_pylist()]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of docs, see RUNS.

    runs lists the runs of MIN_WORDS words or more by start and period, starts counted in words
    from 0. collapsed is the text with only the first period of each run, words joined by one
    blank. Words are separated by ASCII white space. A null or blank text has no words, no runs
    and an empty collapsed text; repeated rows and null ids are kept; other columns are ignored.
    """
    return map_texts(docs, RUNS, _score)
