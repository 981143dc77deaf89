"""Prepares a corpus for training: five stages, each over all that the one before it kept.

Every stage takes (spark, docs, folder) and returns documents. Its result is
written as Parquet and read back for the next one, so a lost executor costs a
part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm import leak_search, line_dedup, mixing, ngram_join, quality_rules
from sellerlens.llm.staging import store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that no quality rule rejects."""
    rules = quality_rules.order_rules(docs)
    return quality_rules.judge(docs, rules, kept="_kept").where("_kept").drop("_kept")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many of them share; ``n_chars`` follows the text."""
    kept = line_dedup.drop_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; repeated rows count once."""
    first = ngram_join.similar_documents(docs).where("doc_id <=> component_id").select("doc_id", "text_id").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("d.text") == F.col("f.text_id"))
    return docs.alias("d").join(first.alias("f"), same, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    passages = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaked = store(leak_search.find_passages(docs, passages).select("doc_id").distinct(), "leaked")
    return docs.alias("d").join(leaked.alias("l"), F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with ``taken``, the number of words to train on, repeats included."""
    taken = mixing.mix(docs).where("taken > 0").select(F.col("row").alias("_row"), "taken").dropDuplicates(["_row"])
    return docs.drop("taken").withColumn("_row", F.xxhash64("doc_id", "text")).join(taken, "_row").drop("_row")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
