import pytest

from dinegrid.plans import places as p
from dinegrid.plans import places_sql as q
from dinegrid.sources.tables import Tables
from tests.oracle import assert_same, duck


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_neighbors_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(p.restaurant_neighbors(t.restaurant), root, q.RESTAURANT_NEIGHBORS_SQL)
    assert_same(p.duplicate_listings(t.restaurant), root, q.DUPLICATE_LISTINGS_SQL)


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {n: (c, size[c]) for n, c in comp.items()}


def test_chains_match_union_find(spark, root):
    t = Tables(spark, root)
    links = duck(root).execute(q.CHAIN_LINKS_SQL).fetchall()
    nodes = {a for a, _ in links} | {b for _, b in links}
    want = _union_find(links, nodes)
    got = {r.id: (r.chainId, r.size) for r in p.restaurant_chains(t.restaurant).collect()}
    assert got == want


def test_chain_links_do_not_grow_with_pairs(spark):
    import random
    rnd = random.Random(3)
    spots = [(37.5 + rnd.random() * 0.03, 127.0 + rnd.random() * 0.03) for _ in range(40)]
    spots += [(35.1 + rnd.random() * 0.001, 129.0 + rnd.random() * 0.001) for _ in range(300)]
    rows = [(i, f" Noodle  {'Bar' if i % 2 else 'House'}", lat, lng) for i, (lat, lng) in enumerate(spots)]
    df = spark.createDataFrame(rows + [(900, None, 35.1, 129.0), (901, "noodle bar", None, 129.0)],
                               "id long, name string, latitude double, longitude double")
    near = p.within_distance_pairs(p._named(df), p._named(df).withColumnRenamed("id", "id2"), 1000.0, left_id="id", right_id="id2", keys=("_name",))
    pairs = [(r.id, r.id2) for r in near.where("id < id2").collect()]
    assert len(pairs) > 20_000 and p.chain_links(df, 1000.0).count() < 1_000
    got = {r.id: (r.chainId, r.size) for r in p.restaurant_chains(df).collect()}
    assert got == _union_find(pairs, {i for pair in pairs for i in pair})


def test_geo_clusters_cover_plausible_listings(spark, sf001):
    t = Tables(spark, sf001)
    z = p.restaurant_geo_clusters(t.restaurant, k=5)
    rows = z.collect()
    assert len({r.id for r in rows}) == len(rows)
    assert {r.zone for r in rows} <= set(range(5))
    plausible = t.restaurant.where("latitude is not null and longitude is not null and "
                                   "not (latitude = 0 and longitude = 0)").count()
    assert len(rows) == plausible
