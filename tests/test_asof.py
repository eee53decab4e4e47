"""Values carried along time, and the jobs built on them, against plain Python.

All records are made up for the tests.
"""

import random

import pytest
from emporia.plans.dimension_history import row_versions
from emporia.plans.dimensions import dimension_rows
from emporia.sources.changes import distinct_messages, parse_changes
from emporia.sources.rules import DIM_RULE_FIELDS, parse_rule_changes
from tests.conftest import change, feed


def rule(op, ts, columns="id,name,city", sink="dim_a"):
    row = {"source_table": "a", "sink_table": sink, "sink_family": "info", "sink_columns": columns, "sink_row_key": "id"}
    return {"before": row if op == "d" else None, "after": None if op == "d" else row, "op": op, "ts_ms": ts}


def test_row_versions(spark):
    made = [
        (1, change("a", "insert", 10, {"id": 1, "name": "x", "city": "p", "other": 1})),
        (2, change("a", "update", 20, {"id": 1, "name": None, "city": "q"})),  # a NULL leaves the name
        (3, change("a", "insert", 10, {"id": 1, "name": "x", "city": "p", "other": 1})),  # replayed
        (4, change("a", "delete", 30, {"id": 1, "name": "x", "city": "q"})),
        (5, change("a", "insert", 40, {"id": 1, "name": None, "city": "r"})),  # the deleted name stays gone
        (6, change("a", "insert", 45, {"id": 2, "name": "y", "city": "s"})),
        (7, change("a", "update", 50, {"id": 1, "name": "z", "city": None})),  # at the time of the edit, so after it
        (8, change("a", "update", 15, {"id": 1, "name": "late", "city": None})),
        (9, change("a", "insert", 5, {"id": 3, "name": "before any rule"})), (10, change("a", "insert", 60, {"id": None, "name": "no key"})),
    ]
    rules = parse_rule_changes(feed(spark, [(1, rule("r", 6)), (2, rule("u", 50, "id,name"))]), DIM_RULE_FIELDS)
    changes = parse_changes(distinct_messages(feed(spark, made)))
    got = row_versions(changes, rules, rows_per_block=3)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in got.collect()) == [
        (1, "1", 1, 10, 15, "change", {"id": "1", "name": "x", "city": "p"}),
        (2, "1", 3, 20, 30, "delete", {"id": "1", "name": "late", "city": "q"}),
        (5, "1", 4, 40, 50, "rule", {"id": "1", "city": "r"}),
        (6, "2", 1, 45, 50, "rule", {"id": "2", "name": "y", "city": "s"}),
        (7, "1", 5, 50, None, None, {"id": "1", "name": "z"}),
        (8, "1", 2, 15, 20, "change", {"id": "1", "name": "late", "city": "p"}),
    ]
    current = {(r.sink_table, r.row_key): r.cells for r in dimension_rows(changes, rules).collect()}
    assert {(r.sink_table, r.row_key): r.cells for r in got.where("valid_to is null").collect()} == current
