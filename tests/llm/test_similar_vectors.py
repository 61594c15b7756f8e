"""Links of vectors against all pairs on small rows."""

import numpy as np

from claimsmith.llm import similar_vectors
from claimsmith.llm.similar_vectors import group_similar_vectors

from .test_near_duplicates import groups

SCHEMA = "vec_id long, embedding array<float>, id int"


def test_recall_and_precision(spark, monkeypatch):
    """A crowd of near copies, exact copies, chains and strangers; blocks are
    made small so that crowded buckets are split."""
    monkeypatch.setattr(similar_vectors, "_BLOCK", 50)
    rng = np.random.default_rng(0)
    strangers = rng.standard_normal((300, 16))
    crowd = strangers[0] + 0.15 * rng.standard_normal((300, 16))
    near = strangers[1:100] + 0.25 * rng.standard_normal((99, 16))
    x = np.concatenate((strangers, crowd, near, strangers[:50], 3 * strangers[50:60])).astype(np.float32)
    docs = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA).repartition(4)
    y = x.astype(np.float64)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    link = y @ y.T >= 0.9
    np.fill_diagonal(link, False)
    got = {r.vec_id: r for r in group_similar_vectors(docs).collect()}
    assert len(got) == len(x)
    count = np.array([got[i].n_links for i in range(len(x))])
    assert (count <= link.sum(axis=1)).all() and count.sum() >= 0.97 * link.sum()
    want = groups(range(len(x)), zip(*(a.tolist() for a in np.nonzero(link))))
    assert np.mean([got[i].component_id == want[i] for i in want]) > 0.97
    assert all(got[i].kept == (got[i].component_id == i) for i in got)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [(i, v, 0) for i, v in enumerate(odd)] + [(10, [1.0, 0.0], 0), (10, [1.0, 0.0], 0), (9, [2.0, -0.0], 0), (None, [1.0, 0.0], 0), (11, [1.0, 0.0, 0.0], 0), (12, [-1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.vec_id if r.vec_id is not None else -1, r.n_links, r.component_id) for r in group_similar_vectors(table).collect())
    assert got == [(-1, 3, 9), *[(i, 0, i) for i in range(6)], (9, 3, 9), (10, 3, 9), (10, 3, 9), (11, 0, 11), (12, 0, 12)]
    assert group_similar_vectors(table.limit(0)).collect() == []
