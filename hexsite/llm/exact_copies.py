"""Find documents with the same text, however many copies one text has.

Texts are compared by SHA-256 digest.  A Misra-Gries pass names the few digests
that may hold a given share of all rows.  Their winners are counted exactly and
broadcast, so copies of a very common text are settled where they are read.
All other digests go through an ordinary grouping and join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsite.session import checkpoint_root


def mark_exact_copies(docs: DataFrame, frequent_share: float = 0.001) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs (doc_id, text)``.

    Of equal texts the row with the largest ``doc_id`` stays.  A null text
    counts as empty.  Rows that repeat the id of the row that stays are the
    same document and stay with it; a null id stays only where no copy has an
    id.  Other columns are ignored.  At most ``1 / frequent_share`` digests are
    broadcast, whatever the size of ``docs``.
    """
    checkpoint_root(docs.sparkSession)
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")).checkpoint()

    def winners(rows: DataFrame) -> DataFrame:
        return rows.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))

    candidates = digests.stat.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent = winners(digests.join(F.broadcast(candidates), "text_sha256", "left_semi"))
    settled = digests.join(F.broadcast(frequent), "text_sha256")
    rest = digests.join(F.broadcast(frequent), "text_sha256", "left_anti")
    return settled.unionByName(rest.join(winners(rest), "text_sha256")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
