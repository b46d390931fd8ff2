import random

import pytest

from sitestream.llm import components as module
from sitestream.llm.components import components


@pytest.fixture(params=[module.BROADCAST_ROWS, 0], ids=["few nodes", "many nodes"], autouse=True)
def broadcast_rows(request, monkeypatch):
    monkeypatch.setattr(module, "BROADCAST_ROWS", request.param)


def brute(links):
    """Join groups link by link."""
    group = {}
    for a, b in links:
        both = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(both, both))
    return {i: min(g) for i, g in group.items()}


def found(spark, links):
    return {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}


def test_equals_joining_link_by_link(spark):
    """A star that holds a third of the links, a chain, pairs in both directions, loops and repeated links."""
    draw = random.Random(3)
    star = [(5000, i) for i in range(5001, 8000)]
    chain = [(i + 1, i) for i in range(100, 160)]
    some = [(draw.randrange(10_000, 14_000), draw.randrange(10_000, 14_000)) for _ in range(1500)]
    links = [*star, *chain, *some, *some[:50], *[(b, a) for a, b in some[:50]], (7, 7)]
    assert found(spark, links) == brute(links)


def test_no_links(spark):
    assert found(spark, []) == {}
