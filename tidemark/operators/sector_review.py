"""Recorded sectors against what each company's own summary says.

Every company is judged by a naive Bayes model learned from all the others.
One model serves all: its word and sector counts include every company, and
each company's own share is taken off before it is scored.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sector_model import label_key


def review_labels(companies: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """One row per company with a known sector and a summary: the sector its summary speaks for.

    ``companies`` has ``symbol``, ``sector`` and ``longBusinessSummary``.  A
    word counts once per summary.  Spark counts words per sector and joins
    the counts, one small list per word, to the companies' words; the list of
    sectors, a few rows, is the only thing every task gets.  The confidence is
    m / (1 + m) for the log-odds m of the best sector over the next, and 0
    where no other sector is known.
    """
    known = companies.where(F.col("sector").rlike(r"\S") & F.col("longBusinessSummary").rlike(r"\S"))
    words = F.array_distinct(F.filter(F.split(F.lower("longBusinessSummary"), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    docs = known.select("symbol", "sector", label_key(F.col("sector")).alias("own"), words.alias("words"))
    pairs = docs.select("symbol", "own", F.explode("words").alias("word"))

    counts = pairs.groupBy("word", F.col("own").alias("sector_key")).agg(F.count(F.lit(1)).alias("n"))
    per_word = counts.groupBy("word").agg(F.collect_list(F.struct("sector_key", "n")).alias("counts"))
    hits = (
        pairs.join(per_word, "word").select("symbol", "own", F.inline("counts"))
        .withColumn("n", F.col("n") - (F.col("own") == F.col("sector_key")).cast("int"))
        .groupBy("symbol", "sector_key").agg(F.sum(F.log1p(F.col("n") / smoothing)).alias("hit"))
        .groupBy("symbol").agg(F.map_from_entries(F.collect_list(F.struct("sector_key", "hit"))).alias("hits"))
    )

    spelled = docs.groupBy(F.col("own").alias("sector_key"), "sector").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.size("words")).alias("words")
    )
    sectors = spelled.groupBy("sector_key").agg(
        F.sum("n").alias("n"), F.sum("words").alias("words"), F.collect_list(F.struct("n", "sector")).alias("spellings")
    ).agg(F.collect_list(F.struct("sector_key", "n", "words", "spellings")).alias("all"))
    vocabulary = per_word.agg(F.count(F.lit(1)).alias("n")).scalar()

    def score(s):
        mine = (s["sector_key"] == F.col("own")).cast("int")
        others = s["n"] - mine
        spelling = F.array_max(F.transform(s["spellings"], lambda p: F.struct(
            (p["n"] - (p["sector"] == F.col("sector")).cast("int")).alias("n"), p["sector"].alias("sector"))))
        total = s["words"] - mine * F.size("words") + smoothing * F.col("vocabulary")
        log_odds = (F.log(others.cast("double")) + F.coalesce(F.element_at("hits", s["sector_key"]), F.lit(0.0))
                    + F.size("words") * (math.log(smoothing) - F.log(total)))
        return F.when(others > 0, F.struct(log_odds.alias("score"), spelling["sector"].alias("sector")))

    scored = docs.join(hits, "symbol", "left").withColumns({"sectors": sectors.scalar(), "vocabulary": vocabulary})
    ranked = scored.select("symbol", "sector", "own", F.sort_array(
        F.filter(F.transform("sectors", score), lambda s: s.isNotNull()), asc=False).alias("best"))
    margin = F.get("best", F.lit(0))["score"] - F.get("best", F.lit(1))["score"]
    suggested = F.get("best", F.lit(0))["sector"]
    return ranked.select(
        "symbol", "sector", suggested.alias("suggested_sector"),
        F.coalesce(margin / (1 + margin), F.lit(0.0)).alias("confidence"),
        F.coalesce(label_key(suggested) != F.col("own"), F.lit(False)).alias("disagrees"),
    )
