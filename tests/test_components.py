import random

import pytest

from txnflow.operators.components import connected_components


def smallest_reachable(links):
    root = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def path(count):
    order = random.Random(1).sample(range(count), count)
    return list(zip(order, order[1:]))


def scattered(nodes, count):
    draw = random.Random(2)
    return [(draw.randrange(-nodes, nodes), draw.randrange(-nodes, nodes)) for _ in range(count)]


@pytest.mark.parametrize(
    "links",
    [[], [(5, 5)], [(2, 1), (1, 2), (2, 1)], [(9, k) for k in range(9)], path(60), scattered(120, 150)],
    ids=["none", "own", "repeated", "hub", "path", "scattered"],
)
def test_components_equal_a_plain_search(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = smallest_reachable([x for x in links if x[0] != x[1]])
    assert len(found) == len(expected)
    assert {r["node"]: r["label"] for r in found} == expected
