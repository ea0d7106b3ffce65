"""From raw documents to packed training sequences.

Each stage gets all rows that the one before it kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.llm.decontaminate import find_leaks
from dimforge.llm.line_quality import keep_good, train_line_model
from dimforge.llm.near_duplicates import near_duplicates
from dimforge.llm.packing import pack, tokenizer_file
from dimforge.llm.scratch import Scratch


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model takes for good ones; it learns from the labelled rows of the whole corpus."""
    model = train_line_model(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                             spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_good(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; a repeated row stays once."""
    found = near_duplicates(docs)
    dropped = found.where("NOT kept").select("doc_id").distinct()
    repeated = found.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = docs.join(dropped.union(repeated), "doc_id", "left_anti")
    if repeated.isEmpty():  # as usual: then the texts are moved once only
        return single.select(docs.columns)
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(once).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with other numbers or names."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids with their place in sequences of 1,024 tokens."""
    return pack(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next one starts."""
    scratch, docs = Scratch(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
