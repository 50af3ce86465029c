"""Connected components of made-up links equal a plain search."""

from __future__ import annotations

import random

from faultlens.llm.components import connected_components


def test_components_equal_a_plain_search(spark):
    made = random.Random(6)
    links = [(made.randrange(300), made.randrange(300)) for _ in range(140)]
    links += [(i, i + 1) for i in range(1000, 1060)]  # a long chain
    links += [(2000, i) for i in range(1900, 1990)] + [(5, 5), (3, 7), (3, 7)]  # a hub, a loop and a repeated link
    least = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(least) and {r["node"]: r["component"] for r in got} == least


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
