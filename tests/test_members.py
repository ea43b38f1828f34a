"""Member jobs against DuckDB reference SQL, brute-force clustering and stated laws."""

import datetime as dt

import pytest


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for mid, email, phone in rows:
        parent.setdefault(mid, mid)
        if email is not None and email.strip(" \t").lower():
            by_key.setdefault("e" + email.strip(" \t").lower(), []).append(mid)
        digits = "".join(c for c in (phone or "") if c in "0123456789")
        if digits:
            by_key.setdefault("p" + digits, []).append(mid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_on_a_long_chain(spark):
    from quarry.operators.components import connected_components
    edges = spark.createDataFrame([(i + 1, i) for i in range(1, 60)] + [(100, 200)], "a bigint, b bigint")
    comp = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(comp[i] == 1 for i in range(1, 61)) and comp[200] == 100 and comp[100] == 100
