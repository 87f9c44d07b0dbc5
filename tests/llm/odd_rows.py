"""Small documents with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, text_key int, place int, n int"


def documents(seed: int = 1) -> list[tuple]:
    """Random prose with copies, edited copies, shared passages, nulls and very short and long texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(40)
    texts = [prose(rng.randint(1, 150)) for _ in range(30)]
    texts += [texts[3], texts[3], texts[7].upper(), f"{prose(5)} {passage} {prose(5)}", f"{passage}\n{passage}"]
    for _ in range(12):
        edited = texts[5].split()
        for _ in range(rng.randint(1, 6)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    texts += [None, None, "", "   ", "\n\n\n\n", "x", "a" * 500, "ab" * 300, "ab" * 300, "é" * 120, prose(5000)]
    texts += ["one\ntwo\nthree\nfour", "zero\none\ntwo\nthree\nfive", "one\ntwo\nthree"]
    rows = [(i * 7, text, rng.choice(["aa", "bb", None]), rng.choice(["s1", "s2", "s3", None]), 5, 6, 7) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, (None, "a text without an id " * 9, "aa", "s1", 0, 0, 0)]
