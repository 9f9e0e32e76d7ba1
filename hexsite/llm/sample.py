"""Pick a bounded sample of rows whatever the size of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_rows(rows: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` of ``rows``, the same ones each time: those whose hash of the column ``key`` is least.

    Only hashes are sorted, so no task sends more rows than the sample holds.
    """
    rank = F.xxhash64(F.lit("sample"), key)
    last = rows.select(rank.alias("rank")).orderBy("rank").limit(n).agg(F.max("rank")).first()[0]
    return rows.where(rank <= F.lit(last).cast("long")).limit(n)
