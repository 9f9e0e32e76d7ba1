"""Corpus jobs over the tables of one data folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexsite.llm import archive
from hexsite.llm.byte_pairs import check_round_trip
from hexsite.llm.decontamination import find_benchmark_passages
from hexsite.llm.exact_copies import mark_exact_copies
from hexsite.llm.language import UNKNOWN, identify_languages
from hexsite.llm.metric_tree import highest_inner_products
from hexsite.llm.near_copies import group_near_copies
from hexsite.llm.passages import remove_repeated_passages
from hexsite.llm.phrases import collocations
from hexsite.llm.repeated_lines import drop_repeated_lines
from hexsite.llm.shards import read_shards, write_shards
from hexsite.llm.token_alignment import align_tokenizers
from hexsite.llm.token_files import read_token_files, write_token_files
from hexsite.session import scratch_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and back, as digests of both."""
    return check_round_trip(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a web archive says, after writing the archive and reading it back."""
    to = scratch_folder(spark, "archive")
    archive.store_records(archive.page_records(_table(spark, folder, "pages")), to)
    return archive.read_records(spark, to).select(
        archive.page_of("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), archive.header_field("WARC-Type").alias("record_type"),
        archive.page_of("WARC-Refers-To").alias("refers_to"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 16 shuffled shards with equal numbers of rows."""
    to = scratch_folder(spark, "shards")
    docs = _table(spark, folder, "documents")
    write_shards(docs, to)
    text = F.coalesce("row.text", F.lit(""))
    return read_shards(spark, to, docs.schema).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of every document lie in the token files, with their checksum."""
    to = scratch_folder(spark, "tokens")
    write_token_files(_table(spark, folder, "documents"), to, _vocabulary("byte_bpe_50k.json"))
    return read_token_files(spark, to).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_copies(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, and whether it is one that the corpus keeps."""
    found = identify_languages(_table(spark, folder, "documents"))
    return found.select("doc_id", "language", "probability",
                        (F.col("has_text") & F.coalesce(F.col("language") != UNKNOWN, F.lit(True))).alias("kept"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return mark_exact_copies(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without passages of 35 words that occur again, as a digest of the kept words."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines that an earlier document holds, as a digest of the kept text."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector the 20 others with the highest inner product."""
    return highest_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level tokenizer and a sentencepiece model cut each document, and how usual its pairs of ids are."""
    return align_tokenizers(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep company most."""
    return collocations(_table(spark, folder, "documents"))
