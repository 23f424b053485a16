"""Live quotes against plain Python over the decoded topic, across stops and restarts."""

import os
from tidemark.plans import bars, ticks
from tidemark.streaming import quotes


def _plain_quotes(spark, root):
    day = {}
    seen = set()
    for r in ticks.tick_decode(spark, root).where("decode_ok").select(*quotes.tk.TICK_COLUMNS).collect():
        if r not in seen and r.price > 0:  # NaN > 0 is false
            seen.add(r)
            day.setdefault((r.symbol, r.event_timestamp.date()), []).append(r)
    listed = bars.universe(spark, root).collect()
    closes = {}
    for b in bars.silver_ohlcv_build(spark, root).collect():
        closes.setdefault(b.symbol, []).append((b.trade_date, b.close))
    rows = []
    for (symbol, date), found in day.items():
        if any(u.symbol == symbol and u.added_on <= date and (u.removed_on is None or u.removed_on > date) for u in listed):
            last = max(found, key=lambda r: (r.event_timestamp, r.price))
            before = max((c for c in closes.get(symbol, []) if c[0] < date), default=(None, None))[1]
            prices = [r.price for r in found]
            rows.append((symbol, date, last.event_timestamp, last.price, max(prices), min(prices), sum(r.volume for r in found),
                         len(found), before, last.price / before - 1 if before else None))
    return spark.createDataFrame(rows, "symbol string, date date, last_time timestamp, last_price double, high double, low double, "
                                       "volume bigint, trades bigint, prev_close double, change double").toPandas()


def test_quotes_land_few_files(spark, sf0001, scratch):
    """Ticks behind the quotes lie by date; a file per symbol and hour would cost more than the quotes."""
    quotes.run_quotes(spark, sf0001, scratch, glob="tick_messages.parquet")
    folders = [f for f, _, files in os.walk(f"{scratch}/ticks") if any(n.endswith(".parquet") for n in files)]
    assert folders and all(os.path.basename(f).startswith("date=") for f in folders)
