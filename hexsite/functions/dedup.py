"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``, then ascending ``tiebreak`` columns.

    ``row_number() = 1`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a key with very many versions is cut down to one
    row per map task and never lands whole in one reducer.
    """
    tiebreak = list(tiebreak) if tiebreak is not None else [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *[F.col(c).asc_nulls_first() for c in tiebreak])
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def latest_load_order() -> list[Column]:
    """Newest load first: ``load_ts`` then ``source_file``, both descending, NULLs last."""
    return [F.col("load_ts").desc_nulls_last(), F.col("source_file").desc_nulls_last()]
