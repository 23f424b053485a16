"""Company snapshots applied in any order against one history of all of them; companies are made up for the tests."""

import random

import pytest

from tidemark.operators import scd2
from tidemark.sources import scd2_store

PROFILE = ("symbol string, shortName string, longName string, sector string, industry string, exchange string, currency string, "
           "country string, state string, city string, fullTimeEmployees long, marketCap long, longBusinessSummary string, "
           "website string, snapshot_date string, ingested_at string")


def profiles(seed):
    """Snapshots of five months; sectors flip back and forth, some companies are missing, some appear twice."""
    rng = random.Random(seed)
    for month in range(1, 6):
        day = f"2025-0{month}-01"
        for symbol in "ABCDEFGH":
            for copy in range(rng.choice([0, 1, 1, 1, 2])):
                sector = rng.choice(["Energy", "Tech", None])
                yield (symbol, symbol, None, sector, None, "X", "USD", "US", None, None, 5, 100 * month + copy, None, None, day, f"{day}T0{copy}:00:00")


@pytest.mark.parametrize("order", [[5, 1, 3, 2, 4], [2, 4, 2, 1, 5, 3, 4]])
def test_any_order_gives_the_same_history(spark, scratch, order):
    conformed = scd2.conform_profiles(spark.createDataFrame([*profiles(len(order))], PROFILE))
    for month in order:
        scd2_store.apply_snapshot(spark, conformed, f"2025-0{month}-01", scratch, "2026-01-01 00:00:00")
    columns = [c for c in scd2.DIM_COLUMNS if c != "processed_at"]
    expected = scd2.full_history(scd2.latest_per_snapshot(conformed)).select(*columns).collect()
    history = scd2_store.read_history(spark, scratch)
    assert sorted(map(str, history.select(*columns).collect())) == sorted(map(str, expected))
    version = scd2_store.published_version(spark, scratch)
    assert not scd2_store.apply_snapshot(spark, conformed, "2025-03-01", scratch)
    assert scd2_store.published_version(spark, scratch) == version


def test_split_and_joined_versions(spark):
    def history(*rows):
        shared = [(s, s, None, sector, None, "X", "USD", "US", None, None, 5, 1, None, None, day, None) for s, sector, day in rows]
        return scd2.latest_per_snapshot(scd2.conform_profiles(spark.createDataFrame(shared, PROFILE)))

    before = scd2.full_history(history(("A", "Tech", "2025-01-01"), ("A", "Tech", "2025-03-01"), ("B", "Tech", "2025-01-01"), ("B", "Energy", "2025-03-01")))
    late = history(("A", "Energy", "2025-02-01"), ("B", "Energy", "2025-02-01"))
    following = history(("A", "Tech", "2025-03-01"), ("B", "Energy", "2025-03-01"))
    effects = scd2.history_effects(before, scd2.insert_snapshot(before, late, following)).collect()
    assert {(r.symbol, r.effective_from.month, r.effect) for r in effects} == {
        ("A", 1, "changed"), ("A", 2, "added"), ("A", 3, "added"), ("B", 1, "changed"), ("B", 2, "added"), ("B", 3, "removed")}
