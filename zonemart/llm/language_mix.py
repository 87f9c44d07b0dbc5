"""The languages of a document as a mixture, found by expectation-maximisation.

Each language is a distribution over hashed byte n-grams. A document's n-grams are taken as
drawn from a mixture of languages; expectation-maximisation finds the shares. A language
stays in the mixture only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemart.llm.tables import bounded_sample, map_texts, ship_package

UNKNOWN = "und"
GRAM_BYTES = 4
TABLE_BITS = 15
# Labelled documents to learn from, at most, for each language.
DOCUMENTS_PER_LANGUAGE = 1_500
# Log-likelihood that a further language must add, for each unit of log(n-grams).
PENALTY = 4.0
EM_STEPS = 12


def gram_counts(text: bytes) -> np.ndarray:
    """Counts of hashed n-grams, A-Z read as a-z and digits and white space as one blank."""
    raw = np.frombuffer(b" " + text.lower().translate(_BLANK) + b" " * GRAM_BYTES, np.uint8).astype(np.uint32)
    grams = raw[: -GRAM_BYTES + 1].copy()
    for i in range(1, GRAM_BYTES):
        grams |= raw[i : len(raw) - GRAM_BYTES + 1 + i] << np.uint32(8 * i)
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS), minlength=2**TABLE_BITS)


_BLANK = bytes(32 if b < 33 or 48 <= b <= 57 else b for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_shares: np.ndarray  # of each n-gram (rows) in each language (columns)

    def mixture(self, text: str | None) -> dict[str, float]:
        """Languages of a text with their shares; empty without letters or without a model."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return {}
        counts = gram_counts(text.encode("utf-8", "replace"))
        seen = np.flatnonzero(counts)
        n, log_p = counts[seen].astype(float), self.log_shares[seen]
        alone = n @ log_p
        best = int(alone.argmax())
        if len(self.languages) == 1:
            return {self.languages[best]: 1.0}
        # Shares relative to the best single language keep the numbers in range.
        ratio = np.exp(np.clip(log_p - log_p[:, [best]], -30, 30))
        penalty = PENALTY * np.log(n.sum() + 1)
        shares, gain = _expectation_maximisation(n, ratio, np.full(ratio.shape[1], 1 / ratio.shape[1]))
        chosen, value = [best], 0.0
        if gain > penalty:  # else no smaller set can pay for a second language either
            order = [best, *(int(i) for i in np.argsort(-shares) if i != best and shares[i] > 0.01)]
            for size in range(2, len(order) + 1):
                _, gain = _expectation_maximisation(n, ratio[:, order[:size]], np.full(size, 1 / size))
                if gain - penalty * (size - 1) > value:
                    chosen, value = order[:size], gain - penalty * (size - 1)
        if len(chosen) > 1:
            part, _ = _expectation_maximisation(n, ratio[:, chosen], np.full(len(chosen), 1 / len(chosen)))
            return {self.languages[i]: float(s) for i, s in zip(chosen, part, strict=True)}
        return {self.languages[best]: float(max(shares[best], 1 / len(self.languages)))}


def _expectation_maximisation(n: np.ndarray, ratio: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares and the log-likelihood gained over the reference language."""
    total = n.sum()
    for _ in range(EM_STEPS):
        shares = shares * (ratio.T @ (n / (ratio @ shares))) / total
    return shares, float(n @ np.log(ratio @ shares))


def fit_languages(labelled: DataFrame, most: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn n-gram shares from rows (doc_id, text, lang); rows with a null text or lang are left out.

    At most `most` documents of each language are used. Every labelled language is learned.
    """
    ship_package(labelled.sparkSession)
    sample = bounded_sample(labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang"), "lang", most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, lang = np.zeros(2**TABLE_BITS, np.int64), None
        for batch in batches:
            lang = batch.column("lang")[0].as_py() if batch.num_rows else lang
            for text in batch.column("text"):
                total += gram_counts(text.as_py().encode("utf-8", "replace"))
        yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [total.tobytes()]})

    rows = sample.groupBy("lang").applyInArrow(count, "lang string, counts binary").collect()
    rows.sort(key=lambda row: row.lang)
    if not rows:
        return LanguageModel((), np.zeros((2**TABLE_BITS, 0)))
    counts = np.array([np.frombuffer(row.counts, np.int64) for row in rows], dtype=float).T
    background = counts.sum(axis=1, keepdims=True) / counts.sum()
    smoothed = counts + 0.5 + 100 * background
    return LanguageModel(tuple(row.lang for row in rows), np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every document: (doc_id, lang_pred, score, languages), one row each.

    score is the main language's share of the text; languages maps each language of the
    chosen set to its share. A text that is null or has no letter is `und` with score 0, as
    is every text when nothing was labelled. Ties go to the language first in code-point
    order. Whole texts are read, whatever their length; only doc_id and text are used.
    """

    def predict(texts: pa.Array) -> list[list]:
        found = [model.mixture(text.as_py()) for text in texts]
        main = [max(mix, key=mix.get) if mix else UNKNOWN for mix in found]
        scores = [min(1.0, mix.get(lang, 0.0)) for mix, lang in zip(found, main, strict=True)]
        return [main, scores, [list(mix.items()) for mix in found]]

    return map_texts(docs, "lang_pred string, score double, languages map<string,double>", predict)
