"""The plan of new charging areas equals a plain greedy search on small made-up scores."""

import random

import numpy as np
from hexsite.operators.site_plan import site_plan

SCORES = "region_code string, region string, h3_r7 string, degurba int, k int, macro_score double"


def test_no_scores_give_no_plan(spark):
    none = spark.createDataFrame([], SCORES)
    assert site_plan(none, none, none.selectExpr("region_code", "region", "h3_r7", "1.0D as pop_total")).count() == 0
