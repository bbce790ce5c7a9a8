"""Differences between two states of a table."""

from __future__ import annotations

from pelican.operators.changes import state_changes


def test_states_differ_by_added_removed_and_changed_rows(spark):
    fields = "name string, part int, size int, note string"
    before = spark.createDataFrame([("same", 1, 5, None), ("gone", 1, 2, "x"), ("new size", 1, 1, "x"), (None, None, 3, "x"),
                                    ("blank", 1, None, None)], fields)
    after = spark.createDataFrame([("same", 1, 5, None), ("same", 2, 5, None), ("new size", 1, 2, "x"), (None, None, 3, None),
                                   ("empty", 1, None, None)], fields)
    found = {(r.name, r.part): (r.change, r.before and tuple(r.before), r.after and tuple(r.after))
             for r in state_changes(before, after, ["name", "part"]).collect()}
    assert found == {("gone", 1): ("removed", (2, "x"), None), ("same", 2): ("added", None, (5, None)),
                     ("new size", 1): ("changed", (1, "x"), (2, "x")), (None, None): ("changed", (3, "x"), (3, None)),
                     ("blank", 1): ("removed", (None, None), None), ("empty", 1): ("added", None, (None, None))}
    assert state_changes(before, before, ["name", "part"]).isEmpty()
    assert state_changes(before.limit(0), after.limit(0), ["name"]).isEmpty()
    assert {r.change for r in state_changes(before.limit(0), after, ["name", "part"]).collect()} == {"added"}
