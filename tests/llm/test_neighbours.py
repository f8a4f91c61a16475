import numpy as np

from rateflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>"


def slow(rows, k=5):
    known = [(i, np.array(v, np.float32).astype(float)) for i, v in rows]
    out = {}
    for i, q in known:
        if i % 50 == 0:
            scored = [(-(q @ v) / np.sqrt((q @ q) * (v @ v)), j) for j, v in known if j != i]
            out[i] = [(j, -s) for s, j in sorted(scored)[:k]]
    return out


def test_recall_and_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 32))
    vectors = centres[rng.integers(0, 40, 3_000)] + 0.5 * rng.standard_normal((3_000, 32))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    want = slow(rows)
    for bucket_rows in (20_000, 50):  # with and without buckets cut into parts
        found = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), "vec_id % 50 = 0", bucket_rows=bucket_rows).collect()
        got = {}
        for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
            got.setdefault(r.query_id, []).append(r.vec_id)
            v, w = (np.array(vectors[k], np.float32).astype(float) for k in (r.query_id, r.vec_id))
            assert abs(r.score - v @ w / np.sqrt((v @ v) * (w @ w))) < 1e-12
        hits = sum(len({j for j, _ in want[q]} & set(got.get(q, []))) for q in want)
        assert hits >= 0.9 * 5 * len(want)


def test_equal_vectors_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(k, [1.0, 2.0]) for k in range(0, 120)] + [(200, None), (250, [0.0, 0.0]), (300, [nan, 1.0]), (350, [inf, 1.0]), (400, [None, 1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), "vec_id % 50 = 0").collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {0: [1, 2, 3, 4, 5], 50: [0, 1, 2, 3, 4], 100: [0, 1, 2, 3, 4]}
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), "vec_id % 50 = 0").count() == 0


def test_ties_between_vectors_of_one_direction_go_to_the_smaller_id(spark):
    rows = [(k, [0.1 * (k + 1), 0.3 * (k + 1), -0.7 * (k + 1)]) for k in range(30)] + [(k, [1.0, 0.1 * k, 0.0]) for k in range(30, 50)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(k, k) for k in range(1, 6)]
