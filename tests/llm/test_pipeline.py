"""The stages of the corpus pipeline on small tables; texts are made up for the tests."""

import random

import corpus_pipeline
import pytest

from tests.llm.conftest import DOCS, ODD

CARD = "4111 1111 1111 1111"


def corpus():
    """Clean texts, two of them nearly equal, one with a made-up card number, and one that only repeats itself."""
    rng = random.Random(1)
    words = ["".join(rng.choices("aeiourstnlm", k=rng.randint(3, 9))) for _ in range(400)]
    for i in range(40):
        yield i, " ".join(rng.choices(words, k=200)) + ".", "en", f"source{i % 2}"
    text = " ".join(rng.choices(words, k=300))
    yield from [(100, text, "en", "source0"), (101, text + " again", "en", "source0"), (102, "buy it now " * 200, "en", "source0"),
                (103, " ".join(rng.choices(words, k=100)) + f" card {CARD} " + " ".join(rng.choices(words, k=100)), "en", "source1")]


def table(spark, rows):
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCS)


def test_stages_take_effect(spark, vocabulary):
    docs, ids = table(spark, corpus()), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "unused")
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        ids[name] = {r.doc_id for r in docs.collect()}
    assert 102 not in ids["quality rules"] and {*range(40), 100, 101, 103} <= ids["quality rules"]
    assert ids["near-duplicate removal"] == ids["quality rules"] - {101}
    assert ids["personal data"] == ids["near-duplicate removal"]
    assert not [r for r in docs.where("doc_id = 103").collect() if CARD in r.text]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, "unused")
    assert last.count() == docs.count() and last.where("n_tokens = 0").isEmpty()


@pytest.mark.parametrize("rows", [[], ODD])
def test_stages_bear_odd_and_empty_tables(spark, vocabulary, rows):
    docs = table(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, "unused").count()
        # Mixing repeats the texts of small sources, other stages add no rows.
        assert found <= len(rows) or rows and name == "source mixing", name
