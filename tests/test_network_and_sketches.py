"""Graph reports against brute force on small graphs; sketches within their stated error."""

from collections import defaultdict, deque

import numpy as np
from pyspark.sql import functions as F

from contrail.operators import graph, sketches
from contrail.sources.tables import flights

# A route network made up for the test: a cycle, a two-way pair, a dead end, a loop.
EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 6), (6, 5), (7, 8), (1, 2), (1, 2), (9, 9), (4, 10)]


def legs_of(spark, edges):
    return spark.createDataFrame(edges, "ORIGIN_AIRPORT_ID int, DEST_AIRPORT_ID int")


def bfs(edges, source):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    hops = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                q.append(v)
    return hops


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def pagerank(edges, d=0.85):
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        new = (1 - d) / n + d * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            break
        r = new
    return {nodes[i]: r[i] for i in range(n)}


def test_reachability_from_hub(spark):
    got = {r.airport_id: r.hops for r in graph.reachability(legs_of(spark, EDGES)).collect()}
    assert got == bfs(EDGES, 1)


def test_components(spark):
    got = {r.airport_id: r.component for r in graph.connected_components(legs_of(spark, EDGES)).collect()}
    assert got == components(EDGES)


def test_traffic_rank(spark):
    got = {r.airport_id: r.rank for r in graph.traffic_rank(legs_of(spark, EDGES)).collect()}
    want = pagerank(EDGES)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-6 * max(1.0, want[k]) + 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_traffic_rank_on_real_routes(spark, sf0001):
    fl = flights(spark, sf0001)
    edges = [(r[0], r[1]) for r in fl.select("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID").collect()]
    want = pagerank(edges)
    got = {r.airport_id: r.rank for r in graph.traffic_rank(fl).collect()}
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-3 * want[k]


def test_distinct_tails_within_five_percent(spark, sf001):
    fl = flights(spark, sf001)
    exact = {r[0]: r[1] for r in fl.groupBy("AIRLINE_ID").agg(F.countDistinct("TAIL_NUM")).collect()}
    est = {r[0]: r[1] for r in sketches.approx_distinct_tails_by_airline(fl).collect()}
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_delay_quantiles_within_rank_error(spark, sf001):
    from contrail.functions.clock import clock_minutes, wrap_signed_minutes

    fl = flights(spark, sf001)
    d = wrap_signed_minutes(clock_minutes("ARR_TIME") - clock_minutes("CRS_ARR_TIME"))
    rows = fl.where(F.col("ARR_TIME").isNotNull()).select("AIRLINE_ID", d.alias("d")).collect()
    by = defaultdict(list)
    for r in rows:
        by[r.AIRLINE_ID].append(r.d)
    for r in sketches.approx_delay_quantiles_by_airline(fl).collect():
        values = np.sort(by[r.AIRLINE_ID])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sample_law(spark, sf001):
    fl = flights(spark, sf001)
    s1 = sketches.sample_legs(fl, 0.01, seed=1)
    assert s1.exceptAll(fl).count() == 0
    sizes = {r[0]: r[1] for r in fl.groupBy("AIRLINE_ID").count().collect()}
    kept = {r[0]: r[1] for r in s1.groupBy("AIRLINE_ID").count().collect()}
    for k, n in sizes.items():
        assert abs(kept.get(k, 0) - 0.01 * n) <= 4 * np.sqrt(0.0099 * n) + 1
    s2 = sketches.sample_legs(fl, 0.01, seed=2)
    assert s1.exceptAll(s2).count() > 0


def test_turnaround_percentiles_within_rank_error(spark, sf001):
    from contrail.operators import legs

    fl = flights(spark, sf001)
    rot = legs.aircraft_rotations(fl).where((F.col("seq") > 1) & (F.col("prev_dest") == F.col("ORIGIN_AIRPORT_ID")))
    by = defaultdict(list)
    for r in rot.select("ORIGIN_AIRPORT_ID", "ground_min").collect():
        by[r[0]].append(r[1])
    got = legs.turnaround_by_airport(fl).collect()
    assert {r.airport_id for r in got} == set(by)
    for r in got:
        values = np.sort(by[r.airport_id])
        n = len(values)
        assert r.turns == n and r.min_ground == values[0]
        for q, v in ((0.5, r.p50_ground), (0.9, r.p90_ground)):
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
