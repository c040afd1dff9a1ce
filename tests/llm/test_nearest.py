import numpy as np

from roadwatch.llm.nearest import nearest


def by_hand(rows, query, k):
    """The k nearest rows from every distance."""
    own = next(np.array(v) for i, v in rows if i == query)
    return sorted((float(np.sqrt(((np.array(v) - own) ** 2).sum())), i) for i, v in rows if i != query)[:k]


def test_recall_scores_and_order(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 24))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000 + i, rows[0][1]) for i in range(40)]
    odd = [(6000, None), (6001, [0.0] * 24), (6002, [None] + [1.0] * 23), (6003, [float("nan")] * 24), (6004, [1.0]), (100, rows[100][1]), (None, rows[5][1])]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, score string")
    got = nearest(frame, frame.filter("vec_id % 100 = 0")).collect()
    queries = {i for i, _ in rows if i % 100 == 0}
    assert {r.query_id for r in got} == queries
    hits = 0
    for query in queries:
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        true = by_hand(rows, query, 10)
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & {i for _, i in true})
    assert hits >= 0.9 * 10 * len(queries)
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(5000, 5010))


def test_fewer_rows_than_neighbours(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in nearest(frame, frame.filter("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest(frame.limit(0), frame).count() == 0
