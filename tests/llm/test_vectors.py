import numpy as np

from tests.llm.test_simhash import plain_components
from tidemark.llm import vectors

VECTORS = "vec_id long, embedding array<float>, label int, links int"


def test_links_and_groups_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[rng.integers(40)] + rng.normal(size=16) * rng.choice([0, 0.1, 0.25])).astype(np.float32).tolist(), int(rng.integers(0, 3)), 0)
            for i in range(600)]
    odd = [(700, None, 1, 0), (701, [0.0] * 16, 1, 0), (702, [float("nan")] * 16, 1, 0), (703, [1.0, None], 1, 0), (704, [], 1, 0),
           (705, rows[0][1], None, 0), (706, [1.0, 2.0], 1, 0), (707, [2.0, 4.0], 1, 0), (708, [float("inf")] * 16, 1, 0), (None, rows[0][1], rows[0][2], 0)]
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    links = [*zip(*np.nonzero(np.triu(close, 1))), (706, 707)]
    root = plain_components([*range(600), *range(700, 709)], links)
    counts = {**dict(enumerate((close.sum(axis=1) - 1).tolist())), **dict.fromkeys(range(700, 709), 0), 706: 1, 707: 1}
    for tile in (64, 10_000):
        found = vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, VECTORS), tile=tile).collect()
        assert len(found) == len(rows + odd)
        assert {r.id: (r.n_links, r.component) for r in found if r.id is not None} == {i: (counts[i], root[i]) for i in root}


def test_candidates_cover_every_pair_at_the_threshold():
    rng = np.random.default_rng(10)
    left, right = rng.normal(size=(200, 8)), rng.normal(size=(300, 8))
    exact = (left @ right.T) / np.linalg.norm(left, axis=1)[:, None] / np.linalg.norm(right, axis=1)
    for threshold in (0.2, 0.8, 0.95):
        assert {*zip(*vectors.similar_pairs(left, right, threshold))} == {*zip(*np.nonzero(exact >= threshold))}


def test_no_vectors(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0
