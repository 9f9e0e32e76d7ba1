"""Drop lines that many documents share, keeping each in one document.

Lines are exploded and reduced to 128-bit hashes of their normalised form, so
grouping and joining never move line texts.  Each document then takes out its
lines by position.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsite.session import checkpoint_root

BLANKS = " \t\n\x0b\x0c\r"


def _line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Every row of ``docs`` as ``row`` (a struct of its columns) with ``kept_text, n_lines, n_dropped``.

    A line whose key has ``min_chars`` code points or more and lies in
    ``min_docs`` documents or more stays only in the document with the smallest
    ``doc_id``, there as often as it occurs.  Kept lines are joined by line
    feeds.  A null or empty text is one empty line.  Rows with equal ``doc_id``
    are one document; rows without one lose only lines that others hold.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    lines = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                        F.posexplode(F.split(text, "\n")).alias("at", "line"))
    keys = (lines.withColumn("line", _line_key(F.col("line"))).where(F.char_length("line") >= min_chars)
            .select("doc_id", "row_key", "at", F.xxhash64("line").alias("hash"),
                    F.xxhash64(F.lit("second half"), "line").alias("hash2")).checkpoint())
    repeated = (keys.groupBy("hash", "hash2")
                .agg(F.min("doc_id").alias("keeper"), F.count_distinct("doc_id").alias("n_docs"))
                .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    dropped = (keys.join(repeated, ["hash", "hash2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy("row_key").agg(F.collect_set("at").alias("dropped")))
    parts = F.split(F.coalesce("row.text", F.lit("")), "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return (rows.join(dropped, "row_key", "left").withColumn("lines", parts)
            .select("row", F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit("")))
                    .otherwise(F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")).alias("kept_text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))
