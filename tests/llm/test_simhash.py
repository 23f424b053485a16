import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import DOCS, ODD
from tidemark.llm import components, simhash
from tidemark.llm.components import connected_components


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def near_copies(rng, n):
    """Texts of random words, many of them with one to three words changed."""
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    texts = []
    for i in range(n):
        if i % 3 and texts:
            text = texts[rng.integers(len(texts))].split()
            for _ in range(rng.integers(0, 3)):
                text[rng.integers(len(text))] = words[rng.integers(300)]
        else:
            text = [words[j] for j in rng.integers(0, 300, rng.integers(30, 200))]
        texts.append(" ".join(text))
    return texts


def test_groups_equal_a_comparison_of_all_pairs(documents):
    texts = near_copies(np.random.default_rng(1), 250)
    rows = [(i + 1, t, "en", "a") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert links
    expected = plain_components(prints, links)
    found = simhash.near_duplicate_groups(documents(rows)).collect()
    assert {r.id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.id: r.component for r in found} == expected


def test_each_close_pair_is_found_once(spark):
    rng = np.random.default_rng(2)
    base = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    values = {b ^ sum(1 << int(i) for i in rng.integers(0, 64, k)) for b in base for k in range(6)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "p long"), "p", 4).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    assert Counter((r.a, r.b) for r in pairs) == Counter(expected)


def test_one_document_of_each_group_stays(documents):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(9, text, "en", "a"), (3, text.upper(), "en", "b"), (5, text + " end", "en", "a"), (8, "quite another text with other words", "en", "a")]
    docs = documents(rows)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 8]


def test_odd_rows(documents, spark):
    docs = documents(ODD)
    groups = simhash.near_duplicate_groups(docs)
    assert groups.count() == len(ODD)
    empty = {r.id: r for r in groups.where("fingerprint = 0").collect()}
    assert {1, 2, 3} <= empty.keys() and {r.component for r in empty.values()} == {1}
    kept = [r.doc_id for r in simhash.without_near_duplicates(docs).collect()]
    assert kept.count(4) == 1 and kept.count(1) == 1 and 2 not in kept
    none = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicate_groups(none).count() == 0 and simhash.without_near_duplicates(none).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i + 1, i) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5), (None, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, **{1000 + i: 1000 for i in range(300)}}
    assert connected_components(spark.createDataFrame([], "x long, y long")).agg(F.count("*")).first()[0] == 0


def test_joins_send_no_table_of_fingerprints_through_the_driver(spark):
    """Even one whose files are small: pairs are found among 35 copies of every fingerprint."""
    prints = spark.range(100).selectExpr("xxhash64(id) AS p")
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    for joined in (simhash.close_pairs(prints, "p", 4), components._large_star(links), components._small_star(links)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
