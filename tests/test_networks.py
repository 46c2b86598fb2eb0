import numpy as np
import pytest

from dinegrid.plans import networks as n
from dinegrid.plans import reports_sql as q
from dinegrid.sources.tables import Tables
from tests.oracle import assert_same, duck


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_covisit_edges_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(n.covisit_edges(t.reservations), root, q.COVISIT_EDGES_SQL)


def test_covisit_rank_matches_dense_power_iteration(spark, sf001):
    t = Tables(spark, sf001)
    con = duck(sf001)
    nodes = sorted(r[0] for r in con.execute("SELECT DISTINCT restaurantId FROM reservations").fetchall())
    pos = {v: i for i, v in enumerate(nodes)}
    N = len(nodes)
    W = np.zeros((N, N))
    for s, d, w in con.execute(q.COVISIT_EDGES_SQL).fetchall():
        W[pos[s], pos[d]] += w
    out = W.sum(axis=1)
    r = np.full(N, 1.0 / N)
    while True:
        flow = np.zeros(N)
        has = out > 0
        flow += (r[has, None] * W[has] / out[has, None]).sum(axis=0)
        new = 0.15 / N + 0.85 * (flow + r[~has].sum() / N)
        done = np.abs(new - r).sum() < 1e-10
        r = new
        if done:
            break
    got = {row.restaurantId: row.score for row in n.covisit_rank(t.reservations).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - r[pos[v]]) for v in nodes) < 1e-9
