"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and encode.

Every stage is a function of (spark, docs, data_dir). Its result is written as Parquet and
read again as the documents of the next stage. All columns of the documents are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.llm import jobs
from zonemart.llm.decontamination import contamination
from zonemart.llm.near_dedup import near_duplicates
from zonemart.llm.source_mix import repeat_documents
from zonemart.llm.tables import read_table, stored, text_key
from zonemart.llm.token_grammar import encode_corpus
from zonemart.llm.toxicity import fit_toxicity, score_toxicity


def _numbered(docs: DataFrame) -> DataFrame:
    """(number, document): a number for each row, in the order of doc_id with null last.

    The number is the doc_id itself unless an id is null or repeated.
    """
    document = F.struct(*docs.columns).alias("document")
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.select(F.col("doc_id").cast("long").alias("number"), document)
    order = F.asc_nulls_last("doc_id"), text_key()
    in_order = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(in_order.select(F.monotonically_increasing_id().alias("number"), document), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = fit_toxicity(jobs.toxicity_labels(docs, read_table(spark, data_dir, "labels")))
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return score_toxicity(whole, model, keep=("document",)).where("predicted = 0").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Rows without an id or with a repeated one are documents of their own; a null id is the largest.
    """
    numbered = _numbered(docs)
    groups = near_duplicates(numbered.select(F.col("number").alias("doc_id"), "document.text"))
    rejected = stored(groups.where("not kept").select(F.col("doc_id").alias("number")), "rejected")
    return numbered.join(rejected, "number", "left_anti").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark, told apart by doc_id (null too) and text."""
    keyed = docs.select(F.struct("doc_id", text_key().alias("text_key")).alias("doc_id"), "text")
    found = contamination(keyed, read_table(spark, data_dir, "benchmark")).where("contaminated")
    rejected = found.select(F.col("doc_id.doc_id").alias("rejected_id"), F.col("doc_id.text_key").alias("rejected_key"))
    same = F.col("doc_id").eqNullSafe(F.col("rejected_id")) & (text_key() == F.col("rejected_key"))
    return docs.join(stored(rejected.distinct(), "rejected"), same, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    return repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids into shard files and list the documents as read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    return encode_corpus(docs, tokenizer, jobs.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of data_dir and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
