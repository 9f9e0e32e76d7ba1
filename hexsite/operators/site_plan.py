"""A plan of new charging areas, each chosen for the people whom nothing before it serves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsite.functions.cells import grid_disk
from hexsite.operators.grid import key_cols
from hexsite.session import scratch_folder


def site_plan(scores: DataFrame, supply: DataFrame, people: DataFrame, picks: int = 50) -> DataFrame:
    """Up to ``picks`` cells with a positive score, one after another, each reaching the most unserved people.

    A cell reaches the scored cells of its region within its ``k`` grid steps.
    Those with a charger are served from the start, those that a pick reaches
    from then on.  What each cell reaches is written once; a pick then needs one
    aggregation, and the driver holds no more than the picks and the cells they
    reach, at most 61 for each.
    """
    spark, keys, region = scores.sparkSession, key_cols(7), ["region_code", "region"]
    open_cells = (scores.select(*keys).join(supply.select(*keys), keys, "left_anti")
                  .join(people.where("pop_total > 0").select(*keys, "pop_total"), keys).withColumnRenamed("h3_r7", "reached"))
    candidates = scores.where("macro_score > 0").select(*keys, "degurba", "k", "macro_score")
    folder = scratch_folder(spark, "reached-cells")
    (candidates.withColumn("reached", F.explode(grid_disk(F.col("h3_r7"), F.col("k"), 7)))
     .join(open_cells, [*region, "reached"]).write.parquet(folder))
    reach = spark.read.parquet(folder)
    cell = reach.select(*region, "reached").schema
    plan, served, total = [], [], 0.0
    while len(plan) < picks:
        left = reach.join(F.broadcast(spark.createDataFrame(served, cell)), cell.names, "left_anti")
        best = (left.groupBy(*candidates.columns).agg(F.sum(F.col("pop_total").cast("double")).alias("people"))
                .where(F.round("people") >= 1).orderBy(F.round("people").desc(), *keys).first())
        if best is None:
            break
        total += best.people
        plan.append((len(plan) + 1, *best, total))
        chosen = [F.col(c) == F.lit(best[c]) for c in keys]
        served += [tuple(r) for r in left.where(chosen[0] & chosen[1] & chosen[2]).select(*cell.names).collect()]
    return spark.createDataFrame(plan, "pick int, region_code string, region string, h3_r7 string, degurba int, k int, "
                                       "macro_score double, people_added double, people_total double")
