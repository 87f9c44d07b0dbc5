"""The operators applied to the tables of a data folder, with production settings.

Each job is a function of (spark, data_dir) over whole tables and returns one row per
document, page or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.llm.byte_bpe import byte_level_tokenizer, decode_ids, encode_texts, read_ranks
from zonemart.llm.decontamination import contamination
from zonemart.llm.kd_search import top_k
from zonemart.llm.language_mix import fit_languages, predict_languages
from zonemart.llm.line_dedup import dedupe_lines
from zonemart.llm.near_dedup import near_duplicates
from zonemart.llm.periodic_runs import periodic_runs
from zonemart.llm.source_mix import mix_sources
from zonemart.llm.suffix_dedup import remove_repeated_strings
from zonemart.llm.tables import read_table, stored
from zonemart.llm.token_grammar import encode_corpus
from zonemart.llm.toxicity import fit_toxicity, remainder, score_toxicity
from zonemart.llm.warc import archive_pages

TOKENIZER_FILE = "word_bpe_49k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2
LANGUAGE_FOLDS, HELD_OUT_LANGUAGE_FOLD = 3, 1
TOXICITY_FOLDS, HELD_OUT_TOXICITY_FOLD = 5, 0


def _held_out(folds: int, fold: int) -> F.Column:
    return F.coalesce(remainder("doc_id", folds) == fold, F.lit(False))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because an earlier text has them, with a digest of the rest."""
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + n_removed).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of three or more lines that an earlier document has."""
    return dedupe_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    learn = remainder("doc_id", LANGUAGE_FOLDS) != HELD_OUT_LANGUAGE_FOLD
    held_out = _held_out(LANGUAGE_FOLDS, HELD_OUT_LANGUAGE_FOLD)
    return predict_languages(docs, fit_languages(docs.where(learn))).withColumn("held_out", held_out)


def toxicity_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents outside the held-out fold: (doc_id, text, toxic)."""
    marked = labels.where(remainder("doc_id", TOXICITY_FOLDS) != HELD_OUT_TOXICITY_FOLD).select(
        F.col("doc_id").alias("marked_id"), "toxic"
    )
    return docs.select("doc_id", "text").join(marked, F.col("doc_id") == F.col("marked_id")).drop("marked_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be toxic, learned from four of five folds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(toxicity_labels(docs, read_table(spark, data_dir, "labels")))
    return score_toxicity(docs, model).withColumn("held_out", _held_out(TOXICITY_FOLDS, HELD_OUT_TOXICITY_FOLD))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back; fails if any record is damaged."""
    _, records = archive_pages(read_table(spark, data_dir, "pages"))
    sound = F.when(F.col("problem").isNull(), F.col("record_type")).otherwise(
        F.raise_error(F.concat(F.lit("damaged record in "), "path", F.lit(": "), "problem"))
    )
    return records.select("page_id", "payload_bytes", "payload_digest", sound.alias("record_type"), "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and a digest of the items they come from."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into compressed shard files and list the documents as read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_corpus(read_table(spark, data_dir, "documents"), tokenizer, END_ID)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at 5 : 2 : 1 takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each document, with digests of all its runs and of the collapsed text."""
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    longest = F.array_max(
        F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period")))
    )
    return (
        periodic_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.start")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.period")).alias("period"),
            F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def byte_level_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes decoded from them."""
    tokenizer = byte_level_tokenizer(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    encoded = stored(encode_texts(read_table(spark, data_dir, "documents"), tokenizer).drop("starts"), "byte_level_ids")
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
