"""Data-quality checks and audits.

A check returns its failing rows (an empty result passes).  A quality report
counts every row-level check of a table in one aggregation over one scan,
adds the grouped checks (uniqueness, row count) and grades each count as
pass, warn or error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsite.functions.cells import is_valid_cell


# --- single checks: each returns the failing rows ---------------------------------

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str], skip_nulls: bool = False) -> DataFrame:
    """Key values that occur more than once, with their count ``cnt``."""
    d = df.dropna(subset=list(cols)) if skip_nulls else df
    return d.groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") > 1)


def check_has_rows(df: DataFrame) -> DataFrame:
    """One row with ``failure = 1`` when the table is empty."""
    return df.limit(1).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0).select(F.lit(1).alias("failure"))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is false (NULL passes)."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows with a negative value (NULL passes)."""
    return df.filter(fails_non_negative(F.col(col)))


def check_positive(df: DataFrame, col: str, allow_null: bool = False) -> DataFrame:
    """Rows with a value <= 0; NULL fails unless ``allow_null``."""
    c = F.col(col)
    return df.filter((c <= 0) | (c.isNull() if not allow_null else F.lit(False)))


def check_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows outside the inclusive range (NULL passes)."""
    return df.filter(fails_between(F.col(col), lo, hi))


def check_values(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose value is not in the list (NULL passes)."""
    return df.filter(fails_values(F.col(col), values))


def check_any_present(df: DataFrame, cols) -> DataFrame:
    """Rows where every one of ``cols`` is NULL."""
    return df.filter(F.coalesce(*[F.col(c) for c in cols]).isNull())


def check_not_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text is NULL or blank."""
    return df.filter(fails_blank(F.col(col)))


def check_prefix(df: DataFrame, col: str, prefixes, allow_null: bool = True) -> DataFrame:
    """Rows whose text starts with none of ``prefixes`` (case ignored); NULL passes when ``allow_null``."""
    return df.filter(fails_prefix(F.col(col), prefixes, null_fails=not allow_null))


def check_geometry_kind(df: DataFrame, col: str, kinds) -> DataFrame:
    """Rows whose geometry is unreadable or of another kind (e.g. POINT, or POLYGON and MULTIPOLYGON)."""
    from hexsite.functions.geometry import ingest_geometry

    kind = ingest_geometry(F.col(col)).getField("kind")
    return df.filter(~F.coalesce(kind.isin(*[k.upper() for k in kinds]), F.lit(False)))


def check_cell_id(df: DataFrame, col: str) -> DataFrame:
    """Rows whose cell id is NULL or not a valid H3 cell."""
    return df.filter(fails_cell_id(F.col(col)))


def check_cell_wkt(df: DataFrame, polygon: str = "cell_wkt_4326", centre: str = "cell_center_wkt_4326") -> DataFrame:
    """Rows whose centre is not a readable point (NULL passes) or whose outline is not a readable polygon."""
    from hexsite.functions.geometry import ingest_geometry

    pk = ingest_geometry(F.col(polygon)).getField("kind")
    ck = ingest_geometry(F.col(centre)).getField("kind")
    bad_poly = ~F.coalesce(pk.isin("POLYGON", "MULTIPOLYGON"), F.lit(False))
    bad_centre = F.col(centre).isNotNull() & ~F.coalesce(ck == "POINT", F.lit(False))
    return df.filter(bad_poly | bad_centre)


def check_distinct_limit(df: DataFrame, keys, col: str, n: int) -> DataFrame:
    """Groups with more than ``n`` distinct values of ``col``, with their count ``distinct_cnt``."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias("distinct_cnt")).filter(F.col("distinct_cnt") > n)


def fails_non_negative(c: Column) -> Column:
    return F.coalesce(c < 0, F.lit(False))


def fails_between(c: Column, lo, hi) -> Column:
    return F.coalesce((c < lo) | (c > hi), F.lit(False))


def fails_not_null(c: Column) -> Column:
    return c.isNull()


def fails_blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def fails_values(c: Column, values) -> Column:
    return F.coalesce(~c.isin(*values), F.lit(False))


def fails_prefix(c: Column, prefixes, null_fails: bool = False) -> Column:
    up = F.upper(c)
    ok = None
    for p in prefixes:
        t = up.startswith(p.upper())
        ok = t if ok is None else (ok | t)
    return F.when(c.isNull(), F.lit(null_fails)).otherwise(~ok)


def fails_cell_id(c: Column) -> Column:
    return ~is_valid_cell(c)


# --- reports ----------------------------------------------------------------------

@dataclass(frozen=True)
class RowCheck:
    """A row-level check: ``fails`` is true on a failing row.

    ``severity='warn'`` grades any failure as a warning; ``error_from`` grades
    counts below it as warnings and from it as errors.
    """

    name: str
    fails: Column
    severity: str = "error"
    error_from: int | None = None


@dataclass(frozen=True)
class UniqueCheck:
    name: str
    cols: tuple
    skip_nulls: bool = False


REPORT_COLUMNS = ["model_name", "check_name", "failures", "status"]


def quality_report(df: DataFrame, model_name: str, row_checks: Sequence[RowCheck],
                   unique_checks: Sequence[UniqueCheck] = (), rowcount: bool = True) -> DataFrame:
    """One row per check: model_name, check_name, failures, status.

    All row checks are counted in a single aggregation; the row count rides
    along in the same scan.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(c.fails).alias(f"c{i}") for i, c in enumerate(row_checks)]
    counts = df.agg(*aggs)
    parts = []
    if rowcount:
        parts.append(counts.select(F.lit("rowcount_gt_0").alias("check_name"),
                                   F.when(F.col("__rows") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
                                   .alias("failures"), F.lit("error").alias("_sev"), F.lit(None).cast("int").alias("_from")))
    for u in unique_checks:
        n = check_unique(df, list(u.cols), u.skip_nulls).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(n.select(F.lit(u.name).alias("check_name"), F.col("failures").cast("bigint"),
                              F.lit("error").alias("_sev"), F.lit(None).cast("int").alias("_from")))
    if row_checks:
        stack = F.explode(F.array(*[
            F.struct(F.lit(c.name).alias("check_name"), F.col(f"c{i}").cast("bigint").alias("failures"),
                     F.lit(c.severity).alias("_sev"), F.lit(c.error_from).cast("int").alias("_from"))
            for i, c in enumerate(row_checks)]))
        parts.append(counts.select(stack.alias("s")).select("s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("_sev") == "warn", F.lit("warn"))
              .when(F.col("_from").isNotNull() & (F.col("failures") < F.col("_from")), F.lit("warn"))
              .otherwise(F.lit("error")))
    return out.select(F.lit(model_name).alias("model_name"), "check_name", "failures", status.alias("status"))


def audit_summary(df: DataFrame, model_name: str) -> DataFrame:
    """One row: model name, row count, and the smallest polygon and point WKT as repeatable samples."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.min("cell_wkt_4326").alias("wkt_polygon_sample"),
                  F.min("cell_center_wkt_4326").alias("wkt_point_sample")).select(
        F.lit(model_name).alias("model_name"), "row_count", "wkt_polygon_sample", "wkt_point_sample")


def audit_samples(df: DataFrame, model_name: str, keys: Sequence[str], n: int = 10) -> DataFrame:
    """Row count beside up to ``n`` sample cells (smallest keys) with WKT; one row even when empty."""
    count = df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(model_name).alias("model_name"), "row_count")
    samples = (df.filter(F.col("cell_wkt_4326").isNotNull())
               .orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
               .select(*keys, "cell_wkt_4326", "cell_center_wkt_4326"))
    # the one-row count meets the samples on the model name, so an empty sample still gives one row
    return count.join(samples.withColumn("model_name", F.lit(model_name)), "model_name", "left").select(
        "model_name", "row_count", *keys, "cell_wkt_4326", "cell_center_wkt_4326")
