"""Webhook jobs on hand-made deliveries and against a plain-Python reading of the sample bodies."""

from __future__ import annotations

import json
import os

import pytest

from pelican.operators import events as E
from pelican.operators.shapes import json_shape
from pelican.plans import events

from .conftest import data_dir

SCHEMA = ("event_id bigint, received_at timestamp_ntz, source string, event_name string, "
          "delivery_id string, ref_sha string, body string")


def python_lookup(body, ref_sha):
    """Plain-Python statement of the commit lookup: matching list elements as five text fields."""
    try:
        items = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(items, list):
        return None
    out = []
    if ref_sha is None:
        return out

    def text(v):
        if isinstance(v, bool) or v is None or isinstance(v, (dict, list, float)):
            return None
        return str(v)

    def get(d, *path):
        for p in path:
            if not isinstance(d, dict):
                return None
            d = d.get(p)
        return d

    for e in items:
        if isinstance(e, dict) and isinstance(get(e, "head", "sha"), str) and get(e, "head", "sha") == ref_sha:
            out.append((text(get(e, "number")), text(get(e, "head", "sha")), text(get(e, "head", "ref")),
                        text(get(e, "base", "sha")), text(get(e, "base", "ref"))))
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_pr_lookup_matches_python(spark, sample):
    folder = os.path.join(data_dir(), sample)
    raw = (spark.read.parquet(f"{folder}/webhook_events.parquet")
                .where("source = 'github-api' AND event_name = 'pulls'").dropDuplicates(["event_id"]).collect())
    want = {r.event_id: python_lookup(r.body, r.ref_sha) for r in raw}
    want = {k: v for k, v in want.items() if v is not None}
    got = {r.event_id: [tuple(p) for p in r.prs] for r in events.pr_lookup_by_commit(spark, folder).collect()}
    assert got == want


def test_pr_lookup_placeholder(spark):
    rows = [(1, None, "github-api", "pulls", "d1", "abc", '[{"number": 1, "head": {"sha": "abc"}}]'),
            (2, None, "github-api", "pulls", "d2", "abc", '{"not": "a list"}')]
    got = E.pr_lookup(spark.createDataFrame(rows, SCHEMA), is_pr=False).collect()
    assert [(r.event_id, [tuple(p) for p in r.prs]) for r in got if r.reason is None] == [(1, [("0000",) * 5])]
    assert [(r.event_id, r.reason) for r in got if r.reason] == [(2, "not one JSON array")]


def test_pr_fields_and_filter_on_odd_bodies(spark):
    # Made-up webhook bodies: a valid open PR, one with a string number, a closed one, broken JSON,
    # a JSON array and a copy of the first delivery.
    pr = {"action": "opened", "pull_request": {"number": 7, "title": 'A "quoted", title\n', "state": "open",
                                               "base": {"ref": "main"}, "head": {"sha": "0123456789abc"}},
          "repository": {"full_name": "o/r"}}
    rows = [(1, None, "github", "example", "d1", None, json.dumps(pr)),
            (2, None, "github", "example", "d2", None, json.dumps({**pr, "pull_request": {**pr["pull_request"], "number": "7"}})),
            (3, None, "github", "example", "d3", None, json.dumps({**pr, "pull_request": {**pr["pull_request"], "state": "closed"}})),
            (4, None, "github", "example", "d4", None, '{"action": "opened",'),
            (5, None, "github", "example", "d5", None, "[1, 2]"),
            (1, None, "github", "example", "d1", None, json.dumps(pr))]
    df = spark.createDataFrame(rows, SCHEMA).dropDuplicates(["event_id"])
    parsed = {r.event_id: r for r in E.pr_events(df).collect()}
    assert parsed[1].valid and parsed[1].pr_number == 7 and parsed[1].title == 'A "quoted", title\n'
    assert parsed[2].valid and parsed[2].pr_number is None
    assert not parsed[4].valid and not parsed[5].valid and parsed[4].action is None
    params = E.bind_pr_parameters(E.match_fields(E.pr_events(df))).collect()
    # A number that is not a JSON integer does not reject the event, but leaves no run name.
    assert sorted((r.event_id, r.run_name, r.short_sha) for r in params) == [
        (1, "github-doubler-test-7-0123456", "0123456"), (2, None, "0123456")]


def test_alert_steps_are_ordered_and_empty_alerts_set_aside(spark):
    alert = {"status": "firing", "commonLabels": {"severity": "critical", "alertname": "CryptoMinerDetected"},
             "alerts": [{"labels": {"pod": "p", "namespace": "n", "instance": "i", "container": "c"}},
                        {"labels": {"pod": "q"}}]}
    rows = [(1, None, "alertmanager", "notify", "d1", None, json.dumps(alert)),
            (2, None, "alertmanager", "notify", "d2", None, json.dumps({**alert, "alerts": []})),
            (3, None, "alertmanager", "notify", "d3", None, json.dumps({**alert, "status": "resolved"}))]
    df = spark.createDataFrame(rows, SCHEMA)
    passed = E.alert_filter(df)
    assert sorted((r.event_id, r.alerts) for r in passed.select("event_id", "alerts").collect()) == [(1, 2), (2, 0)]
    steps = E.response_steps(E.first_alert_labels(passed)).orderBy("event_id", "step_no").collect()
    assert [r.step for r in steps] == list(E.RESPONSE_STEPS)
    assert {r.event_id for r in steps} == {1}
    assert all((r.pod, r.namespace, r.instance, r.container) == ("p", "n", "i", "c") for r in steps)
    assert [r.condition for r in steps if r.condition] == ["scan-image not Succeeded"]


@pytest.mark.parametrize("job", [events.alert_filter, events.explode_items, events.conditional_route, events.event_to_parameters])
def test_bodies_are_parsed_once(spark, job):
    plan = job(spark, os.path.join(data_dir(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def python_shape(value, path="$"):
    """Every path below a JSON value with its type, read recursively."""
    if isinstance(value, dict):
        return {(path, "object")}.union(*[python_shape(v, f"{path}.{k}") for k, v in value.items()])
    if isinstance(value, list):
        return {(path, "array")}.union(*[python_shape(v, path + "[]") for v in value])
    names = {str: "string", bool: "boolean", int: "integer", float: "number"}
    return {(path, names.get(type(value), "null"))}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_schema_report(spark, tmp_path, sample):
    folder = os.path.join(data_dir(), sample)
    found, unreadable = {}, set()
    for r in spark.read.parquet(f"{folder}/webhook_events.parquet").dropDuplicates(["event_id"]).collect():
        try:
            shape = python_shape(json.loads(r.body))
        except (TypeError, ValueError):
            unreadable.add(r.event_id)
            continue
        for field in shape:
            found.setdefault((r.source, r.event_name, *field), []).append(r.event_id)
    got = events.webhook_schema_report(spark, folder, str(tmp_path)).collect()
    assert {tuple(r)[:7] for r in got} == {(*k, len(ids), min(ids), max(ids)) for k, ids in found.items()} and len(got) == len(found)
    assert {(r.path, r.declared) for r in got if r.declared} == {
        (path, "integer" if kind == "bigint" else "string") for _, path, kind in E.PR_FIELDS}
    assert {r.source for r in got if r.declared} == {"github"}
    assert {r.event_id for r in spark.read.parquet(f"{tmp_path}/set_aside").collect()} == unreadable


@pytest.mark.parametrize("text,types", [
    ("1", {"integer"}), ("-1e2", {"number"}), ("1.0", {"number"}), ("null", {"null"}), ("true", {"boolean"}), ('"1"', {"string"}),
    ("9" * 5000, {"integer"}), ("NaN", None), ("-Infinity", None), ("{} {}", None), ("", None), (None, None), ('{"a":', None)])
def test_shape_of_single_values(text, types):
    shape = json_shape(text)
    assert (shape and {f["json_type"] for f in json.loads(shape)}) == types
