"""Turn a table of documents into packed training sequences.

Stages, in order: reject poor documents, drop lines that many documents repeat, keep one of
each group of near duplicates, redact secrets, and pack what is left into token sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.line_dedup import drop_frequent_lines
from shoplens.llm.ngram_join import join_similar
from shoplens.llm.packing import pack_documents, read_tokenizer
from shoplens.llm.quality_rules import LineRules, apply_quality_rules
from shoplens.llm.secrets import redact_secrets
from shoplens.session import brief_shuffles, run_folder


def _changed(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` after ``change``, which sees ids and texts alone, with the length of the texts counted anew.

    The other columns travel as one, so their names cannot clash with those an operator adds.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    row = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))
    out = change(row).select("doc_id", "text", *[F.col("_others")[c].alias(c) for c in others])
    if "n_chars" in others:
        out = out.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("long"))
    return out.select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines; short ones may be good."""
    return _changed(docs, lambda d: apply_quality_rules(d, LineRules(min_words=3)).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    return _changed(docs, drop_frequent_lines)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word sets, 80 percent in common).

    Rows that repeat an id and a text become one.  Rows without an id cannot stand for a group:
    they are kept, once for each text.
    """
    first = join_similar(docs).filter("doc_id = component_id").select("doc_id").distinct()
    copies = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    named = docs.join(first, "doc_id", "left_semi").withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")
    return named.unionByName(docs.filter("doc_id is null").dropDuplicates(["text"]))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced."""
    return _changed(docs, redact_secrets)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences that hold all documents."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored, so a failed stage repeats alone."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    with brief_shuffles(spark):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    return docs
