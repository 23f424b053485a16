"""Properties over generated inputs: history laws, quarantine split, RSI bounds, conformance."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tidemark.operators import clean, scd2

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

snapshot_plans = st.lists(
    st.lists(st.tuples(st.sampled_from("ABCD"), st.sampled_from(["Tech", "Energy", None]), st.integers(1, 3)),
             min_size=0, max_size=6),
    min_size=1, max_size=4,
)


closes = st.one_of(st.floats(-5, 500, allow_nan=False), st.just(float("nan")), st.none())


slots_strategy = st.lists(st.integers(0, 30), min_size=1, max_size=12, unique=True)


@SETTINGS
@given(
    slot_days=slots_strategy,
    listings=st.lists(st.tuples(st.sampled_from("ABCDE"), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 35))),
                      min_size=1, max_size=5, unique_by=lambda t: t[0]),
    landed=st.lists(st.tuples(st.integers(0, 30), st.sampled_from("ABCDEF")), max_size=25),
)
def test_missing_from_schedule_matches_brute_force(spark, slot_days, listings, landed):
    from tidemark.operators.calendar import missing_from_schedule

    base = dt.date(2024, 1, 1)
    def day(n):
        return base + dt.timedelta(days=n)

    slots = sorted(day(n) for n in slot_days)
    landed_rows = sorted({(day(n), s) for n, s in landed if day(n) in slots})
    listing_rows = [(s, day(a), day(r) if r is not None else None) for s, a, r in listings]
    slots_df = spark.createDataFrame([(d,) for d in slots], "load_date date")
    landed_df = spark.createDataFrame(landed_rows, "load_date date, symbol string")
    listed_df = spark.createDataFrame(listing_rows, "symbol string, added_on date, removed_on date")
    missing, expected_landed = missing_from_schedule(landed_df, listed_df, slots_df, "load_date")
    expected = {(d, s) for s, a, r in listing_rows for d in slots if a <= d and (r is None or d < r)}
    got_missing = {(r["load_date"], r["symbol"]) for r in missing.collect()}
    got_landed = {(r["load_date"], r["symbol"]) for r in expected_landed.collect()}
    assert got_missing == expected - set(landed_rows)
    assert got_landed == expected & set(landed_rows)


@SETTINGS
@given(
    steps=st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=0, max_size=5),
    open_last=st.booleans(),
    facts=st.lists(st.integers(-2, 45), min_size=1, max_size=10),
)
def test_as_of_join_matches_brute_force(spark, steps, open_last, facts):
    """Histories as type 2 builds them: ordered, non-overlapping, possibly gapped or empty intervals."""
    base = dt.date(2024, 1, 1)
    rows, t = [], 0
    for i, (gap, length) in enumerate(steps):
        start = t + gap
        end = start + length
        last = i == len(steps) - 1
        rows.append(("A", base + dt.timedelta(days=start),
                     None if (last and open_last) else base + dt.timedelta(days=end), f"v{i}"))
        t = end
    vdf = spark.createDataFrame(rows, "symbol string, effective_from date, effective_to date, sector string")
    fdf = spark.createDataFrame([("A", base + dt.timedelta(days=n), i) for i, n in enumerate(facts)],
                                "symbol string, trade_date date, n int")
    got = {r["n"]: r["sector"] for r in scd2.join_as_of(fdf, vdf, "symbol", "trade_date", ["sector"]).collect()}
    for i, n in enumerate(facts):
        d = base + dt.timedelta(days=n)
        valid = [name for _s, f, t_, name in rows if f <= d and (t_ is None or d < t_)]
        assert len(valid) <= 1
        assert got[i] == (valid[0] if valid else None), (d, rows)
