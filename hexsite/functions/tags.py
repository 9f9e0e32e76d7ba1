"""Tag, text and number cleaning expressions (all JVM-side Spark built-ins)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once per row however often ``use`` names it.

    A filter on a plain expression would parse the tags again for each key it looks up.
    """
    return F.transform(F.array(value), use).getItem(0)


def parse_tags(text: Column) -> Column:
    """``"k"=>"v",...`` text as ``map<string,string>``.

    The text becomes a JSON object once ``"=>"`` turns into ``":"``.  NULL,
    blank or malformed text, and text that repeats a key, give NULL, never a
    partial map.
    """
    js = F.try_parse_json(F.concat(F.lit("{"), F.replace(text, F.lit('"=>"'), F.lit('":"')), F.lit("}")))
    tags = F.try_variant_get(js, "$", "map<string,string>")
    return F.when(text.isNull() | (F.trim(text) == ""), F.lit(None)).otherwise(tags)


def tag(tags: Column, key: str) -> Column:
    """Value of one tag; a missing key gives NULL."""
    return tags.getItem(key)


def whole_number(text: Column, to: str = "int") -> Column:
    """Text as a whole number, rounded half away from zero; NULL when not numeric."""
    return F.trim(text).try_cast("decimal(38,0)").try_cast(to)


def blank_to_null(text: Column) -> Column:
    """Empty string to NULL, other values unchanged."""
    return F.when(text == "", F.lit(None)).otherwise(text)


def trim_blank_to_null(text: Column) -> Column:
    """Trimmed text, NULL when blank."""
    t = F.trim(text)
    return F.when(t == "", F.lit(None)).otherwise(t)


def yes_no(text: Column) -> Column:
    """yes/true/1 -> true, no/false/0 -> false (any case), anything else NULL."""
    t = F.lower(text)
    return (F.when(t.isin("yes", "true", "1"), F.lit(True))
            .when(t.isin("no", "false", "0"), F.lit(False)))


def is_yes(text: Column) -> Column:
    """True for yes/true/1 in any case, else false."""
    return F.coalesce(F.lower(text).isin("yes", "true", "1"), F.lit(False))


def null_if_missing(x: Column, missing: int = -9999) -> Column:
    """The census marker for a missing count becomes NULL."""
    return F.when(x == missing, F.lit(None)).otherwise(x)


def classify_by_priority(tags: Column, keys, use_columns: bool = False) -> tuple[Column, Column]:
    """(class, value) of the first key in ``keys`` that has a value; an empty string counts as a value.

    With ``use_columns`` a key's own column beats its tag.
    """
    values = [F.coalesce(F.col(key), tag(tags, key)) if use_columns else tag(tags, key) for key in keys]
    return F.coalesce(*[F.when(v.isNotNull(), F.lit(key)) for key, v in zip(keys, values)]), F.coalesce(*values)


def with_class(df: DataFrame, keys, class_name: str, value_name: str, use_columns: bool = False) -> DataFrame:
    """Add the class and value that ``classify_by_priority`` finds in ``tags``."""
    cls, value = classify_by_priority(F.col("tags"), keys, use_columns)
    # As generated columns they are worked out once per row, also where a filter reads them.
    return df.select("*", F.inline(F.array(F.struct(cls.alias(class_name), value.alias(value_name)))))


def clamp(x: Column, lo, hi) -> Column:
    """``x`` limited to [lo, hi]; NULL stays NULL."""
    return F.when(x.isNotNull(), F.least(F.lit(hi), F.greatest(F.lit(lo), x)))


def clean_columns(df, spec: dict):
    """Apply cleaning rules column by column.

    ``spec`` maps a column to one of ``"whole"`` (text to whole number),
    ``"missing"`` (-9999 to NULL), ``"blank"`` (trim, blank to NULL),
    ``"flag"`` (yes/true/1 and no/false/0 to boolean), ``"clamp01"``, or
    ``("clamp", lo, hi)``.
    """
    rules = {"whole": lambda c: whole_number(c), "missing": null_if_missing, "blank": trim_blank_to_null,
             "flag": yes_no, "clamp01": lambda c: clamp(c, 0.0, 1.0)}
    out = {}
    for name, rule in spec.items():
        c = F.col(name)
        out[name] = clamp(c, rule[1], rule[2]) if isinstance(rule, tuple) else rules[rule](c)
    return df.withColumns(out)
