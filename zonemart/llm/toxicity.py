"""Toxicity by compression distance and by the use of words that mark toxic text.

Two zstandard dictionaries are made, one from ordinary text and one from toxic text. Short
windows of a document are compressed with both; text that the toxic dictionary shortens is
text that toxic documents have and ordinary ones lack. Words and beginnings of words that
toxic text uses far more often are counted as well, so inflected forms that no labelled
document had still count. A logistic curve, fitted on labelled documents that neither the
dictionaries nor the word list have seen, turns both into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemart.llm.tables import bounded_sample, map_texts, stored

# Bytes of a window, and how far it reaches into the next one so that no word is cut for both.
WINDOW_BYTES = 64
OVERLAP_BYTES = 8
# Words in each dictionary. Both hold the ordinary words; the toxic one puts toxic words before them.
ORDINARY_WORDS = 1000
TOXIC_WORDS = 400
# A word or stem marks toxic text if it makes up at least TOXIC_RATE times as large a share of
# the words there as in ordinary text, before at least MIN_CONTEXTS different words (a copied
# passage always repeats one). Stems are the first letters of a word, in each of STEM_LETTERS.
MIN_CONTEXTS = 5
TOXIC_RATE = 20
STEM_LETTERS = (4, 5, 6, 7, 8)
# Labelled documents to learn from, at most, for each label.
TOXIC_DOCUMENTS = 3_000
ORDINARY_DOCUMENTS = 9_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    marks: frozenset[str]  # stems, and whole words with a blank after them
    weights: tuple[float, ...]

    def features(self, texts: pa.Array) -> np.ndarray:
        """Mean bytes saved by the toxic dictionary per window, the share of windows with a clear
        saving, and the logarithms of the number and the percentage of words that mark toxic text."""
        plain, toxic = _compressor(self.ordinary), _compressor(self.toxic)
        heads = {mark.rstrip()[: STEM_LETTERS[0]] for mark in self.marks}
        out = np.zeros((len(texts), 4))
        for i, text in enumerate(texts):
            lower = (text.as_py() or "").lower()
            words = _WORD.findall(lower)
            marked = sum(self._marks(word) for word in words if word[: STEM_LETTERS[0]] in heads)
            out[i, 2:] = np.log1p(marked), np.log1p(100 * marked / max(1, len(words)))
            body = lower.encode("utf-8", "replace")
            windows = [
                body[at : at + WINDOW_BYTES + OVERLAP_BYTES] for at in range(0, len(body), WINDOW_BYTES)
            ]
            if windows:
                saved = np.array([len(plain.compress(w)) - len(toxic.compress(w)) for w in windows])
                out[i, :2] = saved.mean(), (saved >= 2).mean()
        return out

    def _marks(self, word: str) -> bool:
        return f"{word} " in self.marks or any(word[:n] in self.marks for n in STEM_LETTERS)

    def score(self, texts: pa.Array) -> np.ndarray:
        return _logistic(_design(self.features(texts)) @ np.array(self.weights))


def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=14,
        hash_log=12,
        chain_log=12,
        search_log=4,
        min_match=4,
        target_length=16,
        strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=0,
        write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _design(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Newton's method with a small ridge, so that separable labels give finite weights."""
    x, weights = _design(features), np.zeros(features.shape[1] + 1)
    for _ in range(50):
        p = _logistic(x @ weights)
        slope = x.T @ (labels - p) - 0.01 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(w) for w in weights)


def _word_use(sample: DataFrame) -> DataFrame:
    """For each word: documents with it and uses of it by label, and words that follow it in toxic ones."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    following = F.concat(F.slice("words", 2, F.size("words")), F.array(F.lit("")))
    pairs = sample.select("doc_id", "toxic", words.alias("words")).where(F.size("words") > 0)
    ordinary = 1 - F.col("toxic")
    return (
        pairs.select("doc_id", "toxic", F.explode(F.arrays_zip("words", following.alias("next"))).alias("w"))
        .groupBy("doc_id", "toxic", F.col("w.words").alias("word"))
        .agg(F.min("w.next").alias("next"), F.count("*").alias("uses"))
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("n_toxic"),
            F.sum(ordinary).alias("n_ordinary"),
            F.sum(F.col("uses") * F.col("toxic")).alias("toxic_uses"),
            F.sum(F.col("uses") * ordinary).alias("ordinary_uses"),
            F.collect_set(F.when(F.col("toxic") == 1, F.col("next"))).alias("contexts"),
        )
    )


def _toxic_marks(words: DataFrame) -> tuple[DataFrame, frozenset[str]]:
    """Words of toxic text that mark it, by themselves or by a stem, and those words and stems."""
    total = words.agg(F.sum("toxic_uses").alias("toxic"), F.sum("ordinary_uses").alias("ordinary")).first()
    stems = [F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LETTERS]
    marks = F.array_compact(F.array(F.concat("word", F.lit(" ")), *stems))
    forms = words.withColumn("mark", F.explode(marks))
    telling = (
        forms.groupBy("mark")
        .agg(
            F.sum("toxic_uses").alias("toxic_uses"),
            F.sum("ordinary_uses").alias("ordinary_uses"),
            F.size(F.array_distinct(F.flatten(F.collect_list("contexts")))).alias("n_contexts"),
        )
        .where(F.col("n_contexts") >= MIN_CONTEXTS)
        .where(
            F.col("toxic_uses") * F.lit(float(total.ordinary or 0))
            >= TOXIC_RATE * F.col("ordinary_uses") * F.lit(float(total.toxic or 0))
        )
        .select("mark")
    )
    telling = stored(telling, "toxicity_marks")
    marked = forms.where("n_toxic > 0").join(telling, "mark", "left_semi").select("word", "n_toxic").distinct()
    return marked, frozenset(row.mark for row in telling.collect())


def _dictionary(words: DataFrame, count: str, most: int) -> bytes:
    """The most frequent words, the most frequent last, where zstandard reaches them cheapest."""
    top = words.orderBy(F.desc(count), "word").limit(most).select("word").collect()
    return "".join(f" {row.word}" for row in reversed(top)).encode() + b" "


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows (doc_id, text, toxic), toxic being 0 or 1; rows with a null are left out.

    At most TOXIC_DOCUMENTS and ORDINARY_DOCUMENTS rows are used. Two thirds of them make the
    dictionaries and the word list, the others fit the curve. Without labels of both kinds every score is the
    share of toxic labels, 0 without any.
    """
    rows = labelled.where("text is not null and toxic in (0, 1) and doc_id is not null").select(
        "doc_id", "text", F.col("toxic").cast("int").alias("toxic")
    )
    sample = stored(
        bounded_sample(rows.where("toxic = 1"), "toxic", TOXIC_DOCUMENTS).unionByName(
            bounded_sample(rows.where("toxic = 0"), "toxic", ORDINARY_DOCUMENTS)
        ),
        "toxicity_sample",
    )
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(3)) == 0
    words = stored(_word_use(sample.where(~for_curve)), "toxicity_words")
    ordinary = _dictionary(words.where("n_ordinary > 0"), "n_ordinary", ORDINARY_WORDS)
    marked, marks = _toxic_marks(words)
    model = ToxicityModel(ordinary, _dictionary(marked, "n_toxic", TOXIC_WORDS) + ordinary, marks, ())
    measured = map_texts(
        sample.where(for_curve),
        "a double, b double, c double, d double",
        lambda texts: list(model.features(texts).T),
        keep=("toxic",),
    ).collect()
    labels = np.array([row.toxic for row in measured], dtype=float)
    if len(set(labels)) < 2:
        rate = float(labels.mean()) if len(labels) else 0.0
        return replace(model, weights=(30.0 if rate > 0.5 else -30.0, 0.0, 0.0, 0.0, 0.0))
    features = np.array([(row.a, row.b, row.c, row.d) for row in measured])
    return replace(model, weights=_fit_logistic(features, labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to the columns in keep, one row per document.

    Whole texts are read, whatever their length. A null text scores like an empty one, as
    text without any toxic window. Only text and keep are read.
    """

    def score(texts: pa.Array) -> list[list]:
        scores = model.score(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_texts(docs, "score double, predicted int", score, keep=keep)


def remainder(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo folds; null for a null id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))
