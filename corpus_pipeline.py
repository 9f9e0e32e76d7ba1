"""Turn the ``documents`` of a data folder into token ids for training a language model.

Documents in no known language go, then lines that earlier documents hold,
near copies of other documents, and documents with passages of benchmark items.
What stays is encoded.  Every stage is a function of (spark, docs, folder); its
result is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexsite.llm.byte_pairs import encode_texts
from hexsite.llm.decontamination import find_benchmark_passages
from hexsite.llm.language import UNKNOWN, identify_languages
from hexsite.llm.near_copies import group_near_copies
from hexsite.llm.repeated_lines import drop_repeated_lines
from hexsite.session import scratch_folder


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those in no known language and those without text.

    Where no document declares a language, none can be judged, and all with text stay.
    """
    rejected = identify_languages(docs).where(~F.col("has_text") | (F.col("language") == UNKNOWN))
    key = F.xxhash64("doc_id", "text")
    return docs.join(rejected.select("row_key").distinct(), key == F.col("row_key"), "left_anti")


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; one that loses all its lines stays with an empty text."""
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return drop_repeated_lines(docs).select(
        *(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies, and all rows without words.

    Rows are told apart by id and text together, so texts that share an id are
    not lost.  Of rows equal in both one stays.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    # Three steps read the groups, so they are found once and written: keys and numbers only.
    folder = scratch_folder(spark, "groups")
    group_near_copies(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")).write.parquet(folder)
    groups = spark.read.parquet(folder).withColumnRenamed("doc_id", "row_key")
    others = groups.where("component_id <> row_key").select("row_key").distinct()
    repeated = groups.where("component_id = row_key and n_shingles > 0").groupBy("row_key").count().where("count > 1").select("row_key")
    kept = rows.join(others, "row_key", "left_anti")
    once = kept.join(repeated, "row_key", "left_anti")
    return once.unionByName(kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item, those without text among them."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_benchmark_passages(docs, benchmark).where(F.size("hits") == 0).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every row; one without text has none."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(docs, ranks).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("known languages", known_languages),
    ("own lines", own_lines),
    ("one of each group", one_of_each_group),
    ("without benchmark", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; what each returns is kept until the application ends."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    to = scratch_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{to}/{k}")
        docs = spark.read.parquet(f"{to}/{k}")
    return docs
