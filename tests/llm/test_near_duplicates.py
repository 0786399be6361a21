import random

import pytest

from geotrend.llm import near_duplicates
from geotrend.llm.near_duplicates import connected_components, drop_near_duplicates, group_near_duplicates

from tests.llm.conftest import ODD_TEXTS

SCHEMA = "component string, doc_id bigint, text string"


def expected(texts, length, percent):
    """Brute force over all pairs."""
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("　", "_").replace("\xa0", "_").split()
        sets[i] = {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    top = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((top[i], top[j]))
                top = {k: low if v == high else v for k, v in top.items()}
    return {i: (len(sets[i]), top[i]) for i in sets}


@pytest.mark.parametrize("node, block", [(1000, 4096), (8, 7)])
def test_equals_brute_force(spark, monkeypatch, node, block):
    monkeypatch.setattr(near_duplicates, "NODE_TEXTS", node)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng = random.Random(8)
    word = lambda: rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("lmnrs") + rng.choice(["", "é", "T"])
    texts = list(ODD_TEXTS)
    for _ in range(25):
        base = [word() for _ in range(rng.randint(2, 90))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy) if rng.random() < 0.7 else "\n".join(copy).upper().replace("É", "é"))
    ids = rng.sample(range(10_000), len(texts))
    rows = dict(zip(ids, texts))
    docs = spark.createDataFrame([("x", i, t) for i, t in rows.items()] + [("x", None, texts[9])], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs, 4).collect()}
    assert got.pop(None)[1] is None
    assert got == expected(rows, 4, 80)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(map(str, range(60)))
    rows = [("a", 3, text), ("b", 1, text + " x"), ("c", 2, text), ("d", 1, text + " x"), ("e", None, text), ("f", 7, None), ("g", 8, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 7, 8] and kept.count() == 4
    assert group_near_duplicates(docs.limit(0)).collect() == []


def test_different_texts_of_one_id_stay(spark):
    texts = [" ".join(map(str, range(k, k + 60))) for k in (0, 100)]
    docs = spark.createDataFrame([("a", 1, texts[0]), ("b", 1, texts[1]), ("c", 1, texts[0])], SCHEMA)
    assert sorted(r.text for r in drop_near_duplicates(docs).collect()) == sorted(texts)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(5, 6), (6, 5), (7, 7)], "a bigint, b bigint")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {5: 5, 6: 5}
