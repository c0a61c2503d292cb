"""Saved model tables: catalog, tree dumps, split statistics and scoring."""

from __future__ import annotations

import math

import pytest

from contrail import jobs


def brute_force_forest(nodes, slots, flight):
    """Walk every tree in plain Python for one flight row."""
    names = {s.slot: s.name for s in slots if s.slot is not None}

    def value(slot):
        name = names[slot]
        if name in flight:
            return float(flight[name])
        column = next(c for c in ("DESTINATION_AIRPORT", "ORIGIN_AIRPORT", "AIRLINE") if name.startswith(c + "_"))
        return 1.0 if flight[column] == name[len(column) + 1:] else 0.0

    trees: dict = {}
    for n in nodes:
        trees.setdefault(n.treeID, {})[n.nodeData.id] = n.nodeData
    shares = []
    for tree in sorted(trees):
        node = trees[tree][0]
        while node.leftChild != -1:
            go_left = value(node.split.featureIndex) <= node.split.leftCategoriesOrThreshold[0]
            node = trees[tree][node.leftChild if go_left else node.rightChild]
        shares.append(node.impurityStats[1] / sum(node.impurityStats))
    return sum(shares) / len(shares)


def test_tree_shape_laws(spark, tables):
    rows = jobs.forest_tree_shape(spark, tables["sf0.01"]).collect()
    assert {r.model_id for r in rows} == {"cancellation_forest", "departure_delay_forest", "arrival_delay_forest"}
    for r in rows:
        assert r.n_nodes == 2 * r.n_leaves - 1
        assert 0 <= r.depth <= 5
