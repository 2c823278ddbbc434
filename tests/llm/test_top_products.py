"""Exact product search against all products, on vectors made up for the test."""

import numpy as np
import pytest

from costlens.llm import top_products as module
from costlens.llm.top_products import top_products


def expected(rows, k):
    sound = {i: np.floor(64 * np.array(v, "f8")).astype("i8") for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in (i for i in sound if i % 3 == 0):
        others = sorted((-int(v @ sound[q]), i) for i, v in sound.items() if i != q and len(v) == len(sound[q]))
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(others[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_products_match_all_pairs(spark, monkeypatch, spread):
    for name, value in {"BUCKET": 16, "RUN": 64, "CHUNK": 20}.items():
        monkeypatch.setattr(module, name, value)
    r = np.random.default_rng(3)
    centres = r.normal(size=(6, 12))
    vectors = [centres[i % 6] + 0.3 * r.normal(size=12) for i in range(300)]
    vectors = [(v / np.linalg.norm(v) * np.exp(spread * r.normal())).tolist() for v in vectors]
    vectors[40:90] = [vectors[7]] * 50
    rows = list(enumerate(vectors)) + [(300, None), (303, [None] * 12), (306, [float("nan")] * 12), (309, [float("inf")] * 12), (312, [0.0] * 12), (315, [-9.0] * 12), (318, [1.0, 2.0]), (319, [2.0, 1.0]), (321, [])]
    table = spark.createDataFrame([(*x, 1) for x in rows], "vec_id long, embedding array<double>, size int")
    got = top_products(table.union(table.limit(5)), "vec_id % 3 = 0", k=5)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(x) for x in got.collect()) == expected(rows, 5)


def test_products_of_nothing(spark):
    assert top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_pruning_keeps_every_vector_that_reaches_the_score():
    r = np.random.default_rng(4)
    vectors = r.normal(size=(400, 6)) * np.exp(r.normal(size=(400, 1)) / 3)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    norms = np.linalg.norm(vectors, axis=1)
    for query in r.normal(size=(50, 6)):
        products, length = vectors @ query, np.linalg.norm(query)
        for least in np.quantile(products, [0.3, 0.7, 0.95, 1.0]):
            found = module.candidates(query, length, least, (vectors / norms[:, None]).T, norms)
            assert set(np.flatnonzero(products >= least)) <= set([] if found is None else found)
