"""Spelling variants against a comparison of all words; words and typos are made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import ODD
from tidemark.llm import variants


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(rows, letters, least, ratio):
    runs = Counter(re.sub("[A-Z]", lambda m: m.group().lower(), run) for _, text, *_ in rows for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in runs.items() if len(w) >= letters and n >= least}
    form = {}
    out = {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * n else None
        out[w] = (n, len(others), form[w], words.get(form[w]))
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] += (root,)
    return out


def typed(seed, n=400):
    """Texts with a few long words, some mistyped once or twice."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abeÉést", k=rng.randint(5, 9))) for _ in range(12)]
    for i in range(n):
        text = []
        for _ in range(rng.randint(0, 40)):
            w = rng.choices(words, [2 ** -k for k in range(12)])[0]
            for _ in range(rng.choice([0] * 12 + [1, 1, 2])):
                at = rng.randrange(len(w))
                w = w[:at] + rng.choice(["", "e", "s", "÷", w[at] * 2]) + w[at + 1:]
            text.append(w.upper() if rng.random() < .1 else w)
        yield i, " ".join(text), "en", "s"


@pytest.mark.parametrize("letters,least,ratio,tile", [(7, 2, 10, 50_000), (5, 1, 2, 20)])
def test_equals_comparing_all_words(spark, documents, monkeypatch, letters, least, ratio, tile):
    monkeypatch.setattr(variants.near_words, "__defaults__", (tile, tile))
    rows = [*typed(letters), *ODD]
    found = variants.spelling_variants(documents(rows).repartition(3), min_letters=letters, min_count=least, ratio=ratio).collect()
    expected = plain_variants(rows, letters, least, ratio)
    assert len(found) == len(expected) > 40
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert any(r.root not in (r.word, r.form) for r in found) or ratio == 10


def test_search_finds_every_near_word():
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abcet", k=8)) for _ in range(600)})
    trie = variants.CountTrie(variants.letter_matrix(words))
    for length in (7, 8, 9):
        guests = sorted({"".join(rng.choices("abcet", k=length)) for _ in range(300)})
        found = [*trie.near(variants.letter_matrix(guests))]
        pairs = [(guests[v], words[w]) for visitor, word in found for v, w in zip(visitor, word)]
        assert len(pairs) == len(set(pairs)) > 0
        assert set(pairs) == {(g, w) for g in guests for w in words if near(g, w)}


def test_moves_reach_the_key_of_every_near_word():
    for word, other in [("letters", "letter"), ("letters", "lettres"), ("keeper", "keepers"), ("rarer", "rerer"), ("eeeee", "reeee")]:
        if near(word, other):
            a, b = (variants.group_counts(variants.letter_matrix([w]))[0, :2].astype(int) for w in (word, other))
            move = (len(other) - len(word), *np.subtract(b, a).tolist())
            assert move == (0, 0, 0) or move in variants.MOVES or tuple(-m for m in move) in variants.MOVES


def test_counting_words_takes_little_memory():
    """Keeping all 200,000 different words until the end takes over 25 MB."""
    words = ["Long" + "".join(chr(97 + i // 26 ** k % 26) for k in range(4)) for i in range(200_000)]
    batch = pa.record_batch([pa.array([" ".join(words[i:i + 500]) for i in range(0, len(words), 500)] * 2)], names=["text"])
    del words
    tracemalloc.start()
    found = sum(sum(b["n"].to_pylist()) for b in variants._counts_of(7)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 400_000
    assert peak < 15 << 20


def test_texts_are_counted_in_small_batches(spark, documents, monkeypatch):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, rows, saved = spark.conf.get(key), {}, variants.saved

    def noted(df, name):
        rows.setdefault(name, int(spark.conf.get(key)))
        return saved(df, name)

    monkeypatch.setattr(variants, "saved", noted)
    assert variants.spelling_variants(documents([(1, "letters letters", "en", "s")])).count() == 1
    assert 0 < rows["words"] <= 1000
    assert spark.conf.get(key) == before


def test_no_words(spark, documents):
    assert variants.spelling_variants(documents([])).count() == 0
