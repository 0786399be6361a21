import numpy as np
import pytest

from geotrend.llm.neighbours import CrossPolytopes, cosines, nearest_neighbours, rotate

SCHEMA = "vec_id bigint, vector array<float>, is_query boolean, score string"


def by_comparing_all(rows, count):
    good = [(i, np.array(v, np.float32).astype(np.float64), q) for i, v, q, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, vector, asks in good:
        others = [(j, other) for j, other, _ in good if j != i and len(other) == len(vector)]
        if asks and others:
            score = [float(vector @ x / np.linalg.norm(vector) / np.linalg.norm(x)) for _, x in others]
            out[i] = sorted((-round(s, 12), j) for s, (j, _) in zip(score, others))[:count]
    return out


def search(spark, rows, **options):
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-round(r.score, 12), r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


def test_rotations_keep_angles():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 50, 16))
    signs = rng.choice([-1.0, 1.0], (3, 16))
    assert np.allclose(cosines(rotate(a, signs), rotate(b, signs)), cosines(a, b))
    assert np.allclose(np.linalg.norm(rotate(a, signs), axis=1), np.linalg.norm(a, axis=1))


def test_a_vector_is_in_its_nearest_bucket():
    vectors = np.random.default_rng(2).normal(size=(40, 10))
    for rows in (10, 10**5, 10**7):
        hashes = CrossPolytopes.of(10, rows)
        assert (hashes.rank(vectors, vectors) == 1).all()


@pytest.mark.parametrize("size,rows,buckets", [(64, 51_000, 128), (64, 10**6, 2048), (64, 10**12, 1 << 14), (768, 10**12, 1 << 16), (1, 10, 2)])
def test_buckets_grow_with_the_table(size, rows, buckets):
    assert CrossPolytopes.of(size, rows).buckets == buckets


def test_finds_most_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), i % 20 == 0, "x") for i, v in enumerate(rng.normal(size=(4000, 24)).astype(np.float32))]
    got, want = search(spark, rows), by_comparing_all(rows, 5)
    assert got.keys() == want.keys() and all(len(x) == 5 for x in got.values())
    assert np.mean([len(set(got[i]) & set(want[i])) / 5 for i in want]) >= 0.9


def test_odd_rows(spark, monkeypatch):
    """Copies, ties, scales and vectors without a direction; with all neighbours wanted, none is missed."""
    monkeypatch.setattr("geotrend.llm.neighbours.BLOCK_ROWS", 50)
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist(), i % 7 == 0, "x") for i, v in enumerate(rng.normal(size=(150, 6)).astype(np.float32))]
    rows += [(200 + i, [1.0, 2.0, 0.0, 0.0, 0.0, 0.0], i % 50 == 0, "x") for i in range(180)]
    odd = [None, [], [0.0] * 6, [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] + [1.0] * 5]
    rows += [(400 + i, v, True, "x") for i, v in enumerate(odd)]
    rows += [(None, [1.0] * 6, True, "x"), (500, [2.0**-100, 2.0**-99, 0.0, 0.0, 0.0, 0.0], True, "x"), (501, [3e38, 0.0, 0.0, 0.0, 0.0, 0.0], None, "x")]
    rows += [(600, [1.0, 0.0], True, "x"), (601, [1.0, 1.0], True, "x"), (602, [1.0, 0.0, 0.0], True, "x")]
    got = search(spark, rows, recall=1.0)
    want = by_comparing_all(rows, 5)
    assert got.keys() == want.keys()
    assert got[200] == want[200] == [(-1.0, 201 + i) for i in range(5)]
    assert np.mean([got[i] == want[i] for i in want]) > 0.95 and got[600] == want[600]


def test_empty_table(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA)).collect() == []
