"""Differences between two layers, and topic records accounted for; all rows are made up for the tests."""

import datetime as dt
import random

import pytest

from tidemark.operators import layer_audit
from tidemark.operators import ticks as tk


@pytest.mark.parametrize("buckets", [1, 7, 4096])
def test_names_every_difference(spark, buckets):
    rng = random.Random(buckets)

    def side():
        return {k: (rng.choice([1.0, None]), rng.choice([2, None])) for k in rng.sample(range(60), 50)}

    left, right = side(), side()
    tables = [spark.createDataFrame([(k, *v) for k, v in t.items()], "k int, a double, b long") for t in (left, right)]
    found = layer_audit.differing_rows(*tables, ["k"], ["a", "b"], buckets).collect()
    expected = {}
    for k in left.keys() | right.keys():
        if k not in right or k not in left:
            expected[k] = ("lost" if k in left else "extra", [])
        elif left[k] != right[k]:
            expected[k] = ("changed", [c for c, x, y in zip("ab", left[k], right[k]) if x != y])
    assert {r.k: (r.difference, r.changed_columns) for r in found} == expected
    assert layer_audit.differing_rows(tables[0], tables[0], ["k"], ["a", "b"], buckets).isEmpty()


def test_every_record_is_accounted_for(spark):
    t = dt.datetime(2026, 3, 2, 10)
    nan = float("nan")
    tick = ("A", t, 1.0, nan, 1.0, 5, "NYSE", "REGULAR")
    rows = [(0, 5, True, *tick), (0, 6, True, *tick), (1, 1, True, *tick), (1, 2, True, "A", t, -1.0, *tick[3:]), (1, 9, False, *[None] * 8), (2, 3, True, "B", *tick[1:])]
    names = "symbol string, event_timestamp timestamp, price double, bid double, ask double, volume long, exchange string, trade_condition string"
    decoded = spark.createDataFrame(rows, f"topic_partition int, msg_offset long, decode_ok boolean, {names}")
    messages = decoded.select("topic_partition", "msg_offset")
    found = tk.path_reconciliation(messages.union(messages.where("msg_offset = 1")), decoded)
    assert sorted(map(tuple, found.collect())) == [
        (0, 5, 6, 2, 0, 0, 0, 2, 0, 1, 1), (1, 1, 9, 3, 6, 1, 1, 2, 1, 1, 0), (2, 3, 3, 1, 0, 0, 0, 1, 0, 0, 1)]
