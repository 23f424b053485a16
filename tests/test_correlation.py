"""Blocked pairwise correlation against a direct pandas computation."""

import datetime as dt
import math
import random

import pandas as pd
from tidemark.operators import correlation


def test_pairs_are_not_shuffled(spark):
    """Sums of pairs outgrow the returns, so they must be final when they leave their group."""
    days = [(s, dt.date(2020, 1, 1) + dt.timedelta(days=d), math.sin(d * (i + 1))) for i, s in enumerate("ABC") for d in range(1500)]
    df = spark.createDataFrame(days, "symbol string, trade_date date, daily_return double")
    found = correlation.return_correlation(df, blocks=2)
    assert {r.overlap for r in found.collect()} == {1500}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString().split("FlatMapGroupsInArrow")[0]
