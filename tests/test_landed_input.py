"""Cases that landed data can hold although the sample tables do not. All rows are made up."""

import datetime as dt

import pytest

from daybook.operators.components import connected_components
from daybook.operators.history import forward_fill_daily, in_force_on


def test_two_change_points_on_one_day_fill_each_day_once(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [(1, day(1), 10, day(4)), (1, day(1), 20, day(4)), (1, day(3), 5, day(4))]
    changes = spark.createDataFrame(rows, "id int, date date, price int, last date")
    filled = forward_fill_daily(changes, ["id"], "date", "last").collect()
    assert sorted((r.date.day, r.price) for r in filled) == [(1, 20), (2, 20), (3, 5), (4, 5)]
    assert [r.price for r in in_force_on(changes, ["id"], "date", "last", day(2)).collect()] == [20]


def test_long_chain_with_awkward_numbers(spark):
    nodes = [0, *range(200, 1, -1), 1]
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (500, 500), (None, 3)], "src int, dst int")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{n: 0 for n in nodes}, 500: 500}
