import numpy as np

from quire.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force(rows, asked, k=5):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    answers = {}
    for q in asked:
        near = unit @ unit[list(ids).index(q)]
        order = sorted((-round(s, 12), i) for s, i in zip(near, ids.tolist()) if i != q)
        answers[q] = [(i, -s) for s, i in order[:k]]
    return answers


def test_recall_against_brute_force(spark):
    numbers = np.random.default_rng(2)
    centres = numbers.standard_normal((12, 24))
    rows = [(k, (centres[k % 12] + numbers.standard_normal(24)).tolist()) for k in range(1500)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = neighbours.search(vectors, vectors.filter("vec_id % 50 = 0")).collect()
    expected = brute_force(rows, range(0, 1500, 50))
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 12)))
    assert got.keys() == expected.keys() and all(len(v) == 5 for v in got.values())
    right = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert right >= 0.95 * 5 * len(expected)


def test_copies_ties_and_odd_vectors(spark):
    same, other = [1.0, 2.0, 0.0], [2.0, -1.0, 1.0]
    rows = [(k, same) for k in range(1, 301)] + [(400, other), (401, [x * 1e200 for x in other])]
    odd = [(500, None), (501, [0.0] * 3), (502, [1.0, None, 2.0]), (503, [float("nan")] * 3), (504, [float("inf"), 1.0, 1.0]),
           (505, [1.0]), (None, same), (400, other)]
    vectors = spark.createDataFrame([(*r, None) for r in rows + odd], SCHEMA)
    found = neighbours.search(vectors, vectors.filter("vec_id in (3, 200, 400, 500, 501)")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == {3: [1, 2, 4, 5, 6], 200: [1, 2, 3, 4, 5], 400: [401, 1, 2, 3, 4]}


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], None), (2, [1.0, 1.0], None), (3, [0.0, 1.0], None)], SCHEMA)
    found = neighbours.search(vectors, vectors.filter("vec_id = 1")).orderBy("rank").collect()
    assert [(r["vec_id"], round(r["score"], 9)) for r in found] == [(2, round(0.5**0.5, 9)), (3, 0.0)]
    assert neighbours.search(vectors.limit(0), vectors).count() == 0
    assert neighbours.search(vectors.filter("vec_id = 1"), vectors).count() == 0
