"""Inputs that are easy to get wrong: long literals, odd JSON, deep trees, split feeds, reloads."""

from __future__ import annotations

import os

import pytest

from quarry.functions.jsonfn import is_json_object
from quarry.operators.hierarchy import expand_hierarchy


@pytest.mark.parametrize(("text", "valid"), [
    ('{"rows":1}', True), ('{"rows":1}\n', True), (' {"a":{"b":[1]}} ', True), ('{}', True), ('{"rows":1} junk}', False),
    ('{"rows":1}{"x":2}', False), ('{"rows":1},{"x":2}', False), ('{"rows":1', False), ('{"a":1,"a":2}', False), ('[1]', False), ('', False), (None, False)])
def test_json_objects(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_object("t")).first()[0] is valid


def test_hierarchy_with_a_repeated_id_ends(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (2, 3), (8, 9), (9, 8)], "id int, parent int")
    assert {(r.node, r.depth) for r in expand_hierarchy(nodes, "id", "parent").collect()} == {(1, 0), (2, 1), (3, 2)}
