import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import top_vectors

SCHEMA = "vec_id long, vector array<long>, label int, score int"


def plain_top(rows, k):
    """Every query against every other row."""
    out = []
    for q, vector in rows.items():
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in rows.items() if i != q and len(v) == len(vector))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def vectors(seed, n=400, width=12):
    """Made-up clusters, with many equal vectors and thus many ties."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-90, 90, (9, width))
    return {i: (centres[rng.integers(9)] + rng.integers(-1, 2, width) * int(rng.integers(0, 30))).tolist() for i in range(n)}


@pytest.mark.parametrize("k,shard,block", [(5, 10_000, 512), (3, 64, 7), (1, 150, 1000)])
def test_equals_scoring_every_pair(spark, k, shard, block):
    rows = vectors(k) | {500: [1, 2], 501: [-3, 4], 505: [0, 0], 510: [7]}
    odd = [(600, None, 1, 0), (605, [], 1, 0), (610, [1, None], 1, 0), (None, [1, 2], 1, 0), (615, [1 << 40, 0], 1, 0)]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows.items()] + odd, SCHEMA)
    found = top_vectors.top_inner_products(table, F.col("vec_id") % 5 == 0, k=k, shard=shard, block=block)
    assert sorted(tuple(r) for r in found.collect()) == plain_top(rows, k)


def test_possible_rows_hold_every_result_wherever_the_search_stops():
    rng = np.random.default_rng(3)
    rows = np.array([*vectors(4, 900).values()])
    index = top_vectors.ImpactIndex(rows)
    stopped = 0
    for query in [*rows[::30], *rng.integers(-9, 9, (20, 12)), np.zeros(12, int)]:
        scores = rows @ query
        members = set(np.flatnonzero(scores >= np.sort(scores)[-5]).tolist())
        for few in (5, 50, 300):
            found = index.possible(query, 5, few)
            stopped += len(found) < len(rows)
            assert members <= set(found.tolist())
    assert stopped > 50


def test_no_vectors(spark):
    assert top_vectors.top_inner_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


def test_dense_vectors_are_scored_in_tasks_of_their_own(spark):
    """Where impacts rule out nothing, the search gives up early and all scores are computed at once."""
    rows = np.random.default_rng(5).normal(0, 30, (3000, 64)).astype(int)
    index = top_vectors.ImpactIndex(rows)
    assert len(index.possible(rows[0], 5, 256, most_impacts=3000)) == 3000
    for query, (at, scores) in zip(rows[:70], index.best(rows[:70], 5)):
        assert len(at) < 300 and sorted(scores)[-5:] == sorted(rows @ query)[-5:]
    table = spark.createDataFrame([(i, v.tolist(), 0, 0) for i, v in enumerate(rows[:400])], SCHEMA)
    found = top_vectors.top_inner_products(table, F.col("vec_id") % 5 == 0, shard=100, block=40)
    assert sorted(tuple(r) for r in found.collect()) == plain_top(dict(enumerate(rows[:400].tolist())), 5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan.split("FlatMapGroupsInArrow")[1]
