"""Collocations against plain Python over all phrases; texts are made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.conftest import ODD
from tidemark.llm import phrases
from tidemark.llm.shared import small_batches


def plain_counts(rows, max_words):
    """Every phrase of every piece, counted one by one."""
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            for k in range(max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - max(k - 1, 0)))
    return counts


def plain_collocations(rows, max_words, min_count, cover, top):
    out = []
    for lang, f in plain_counts(rows, max_words).items():
        frequent = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p in frequent:
            held = [q for q in frequent if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * f[q] >= cover * f[p] for q in held):
                continue
            a = f[p]
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, f[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def texts(seed, n=300):
    rng = random.Random(seed)
    passage = " ".join(f"p{i}" for i in range(40))
    for i in range(n):
        words = rng.choices(["the", "of", "A", "b", "c", "dé", "世", "x-y"], [8, 5, 3, 2, 2, 1, 1, 1], k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " \r\n", " "]) for w in words)
        yield i, text + (passage if i % 7 == 0 else "") + (" | " * (i % 3)), rng.choice(["en", "en", "fr", None]), "s"


@pytest.mark.parametrize("max_words,min_count,cover,top", [(3, 10, 50, 2000), (4, 5, 80, 7), (2, 3, 50, 50)])
def test_equals_counting_every_phrase(spark, documents, monkeypatch, max_words, min_count, cover, top):
    monkeypatch.setattr(phrases, "SHARE", 2000)
    rows = [*texts(max_words), *ODD]
    found = phrases.collocations(documents(rows).repartition(3), max_words=max_words, min_count=min_count, cover_percent=cover, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, max_words, min_count, cover, top)


def test_lots_and_slices_change_nothing(monkeypatch):
    text = b"a b c. a b\n" * 50 + b"tail word"
    whole = [s for s in phrases._slices(text.translate(phrases._FOLD))]
    monkeypatch.setattr(phrases, "LOT", 16)
    cut = [s for s in phrases._slices(text.translate(phrases._FOLD))]
    assert len(whole) == 1 and len(cut) > 20 and b"".join(cut) == whole[0]


def test_dealing_phrases_makes_few_objects_at_once():
    """Objects for all 400,000 phrases would take over 25 MB."""
    words = b" ".join(b"w%d" % (i * 7919 % 400_009) for i in range(400_000))
    table = phrases.phrase_table(words, "en", 3)[3]
    tracemalloc.start()
    parts = sum(1 for _ in phrases._dealt(table, 3, 20))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (len(table), parts) == (399_998, 20)
    assert peak < 20 << 20


def test_counting_a_lot_takes_little_memory():
    """Arrays for a lot of 8 MB take over 70 MB, next to those of Arrow."""
    words = [b"w%d" % (i * 7919 % 400_009) for i in range(400_000)]
    texts = pa.array([b" ".join(words[i:i + 500]).decode() for i in range(0, len(words), 500)] * 5)
    batch = pa.record_batch([pa.array(["en"] * len(texts)), texts], names=["lang", "text"])
    del words
    tracemalloc.start()
    rows = sum(len(b) for b in phrases._phrases_of(3, 20)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows >= 20
    assert peak < 58 << 20


def test_small_parts_carry_no_schema():
    table = pa.table([pa.array([b"en\ta\tb\tc", b"en\td"]), pa.array([3, 1 << 40])], names=["phrase", "n"])
    part = phrases._packed(*(table[c].chunk(0) for c in table.column_names))
    assert len(part) < 100 and phrases._unpacked(part).equals(table)


def test_texts_reach_python_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    with small_batches(spark, 10):
        sizes = spark.range(0, 95, 1, 1).mapInArrow(lambda batches: (pa.record_batch([[len(b)]], ["n"]) for b in batches), "n long").collect()
    assert sum(r.n for r in sizes) == 95 and max(r.n for r in sizes) <= 10
    assert spark.conf.get(key) == before


def test_repeated_passage_is_joined_whole(spark, documents):
    passage = " ".join(f"w{i}" for i in range(70))
    rows = [(i, f"start{i} {passage} end{i}", "en", "s") for i in range(12)] + [(99, "w3 w4", "en", "s")]
    counts = phrases.phrase_counts(documents(rows)).cache()
    found = {(" ".join(r.words), r.n) for r in phrases.passages(counts).collect()}
    words = passage.split()
    # The extra "w3 w4" has a piece end of its own, so the passage is cut at that pair.
    assert found == {(" ".join(words[:5]), 12), (" ".join(words[3:]), 12)}


def test_exact_beyond_64_bits(spark):
    a = 4_000_000_000
    score = spark.range(1).selectExpr(f"cast({a} as decimal(16,0)) n").selectExpr("n * n * 1000000 s", "n * (n + 1) c").selectExpr("s div c").first()[0]
    assert score == 1_000_000 * a * a // (a * (a + 1))


def test_no_texts(spark, documents):
    assert phrases.collocations(documents([])).count() == 0
    assert phrases.collocations(documents([(1, None, None, None), (2, " ,. ", "en", "s")])).count() == 0
