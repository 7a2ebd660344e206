"""Connected components of links."""

from __future__ import annotations

from snapfold.operators import components


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == {
        **{i: 1 for i in range(2, 41)}, **{100 + i: 100 for i in range(1, 60)}}
