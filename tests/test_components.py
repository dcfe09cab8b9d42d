"""Connected components against a plain search."""

import random

from siteworks.operators.components import connected_components


def _groups(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, 200 + i) for i in range(1, 40)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = _groups(links, {n for link in links for n in link})
    assert found == {n: r for n, r in expected.items() if n in found}
    assert {n for n, r in expected.items() if sum(x == r for x in expected.values()) > 1} == set(found)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
