"""Addressed sinks replace only the addresses they write."""

from __future__ import annotations

import datetime as dt
import os

from pelican.operators import runs as R
from pelican.sinks.documents import write_dated_runs

RUNS = "run_id bigint, workflow_name string, started_at timestamp_ntz, status string"


def listed(root: str) -> set[str]:
    found = set()
    for path, _dirs, files in os.walk(root):
        if any(f.endswith(".json") for f in files):
            found.add(os.path.relpath(path, root))
    return found


def test_dated_runs_replace_only_their_own_folders(spark, tmp_path):
    root = str(tmp_path / "runs")
    day1, day2 = dt.datetime(2026, 1, 5, 10), dt.datetime(2026, 12, 31, 23, 59, 59)
    first = spark.createDataFrame([(1, "wf-a", day1, "Failed"), (2, "wf-b", day2, "Succeeded")], RUNS)
    write_dated_runs(first, root).collect()
    # Made-up workflow names that could escape their folder if used as a path unchanged.
    again = spark.createDataFrame([(1, "wf-a", day1, "Succeeded"), (3, "wf-a", day2, "Error"),
                                   (4, "../up", day2, "Failed"), (5, "a/b", day2, "Failed")], RUNS)
    stored = {r.run_id: r.stored_as for r in write_dated_runs(again, root).collect()}
    assert stored[4] == "2026/12/31/..%2Fup/4" and stored[5] == "2026/12/31/a%2Fb/5"
    paths = {p.replace(os.sep, "/") for p in listed(root)}
    assert paths == {"2026/01/05/wf-a/1", "2026/12/31/wf-b/2", "2026/12/31/wf-a/3",
                     "2026/12/31/..%2Fup/4", "2026/12/31/a%2Fb/5"}
    rewritten = spark.read.json(os.path.join(root, "2026/01/05/wf-a/1"))
    assert [r.status for r in rewritten.collect()] == ["Succeeded"]


def test_dated_path_uses_the_start_date(spark):
    df = spark.createDataFrame([(7, "wf", dt.datetime(2026, 3, 9, 0, 0, 1), "Failed")], RUNS)
    assert df.select(R.dated_path().alias("p")).first().p == "2026/03/09/wf/7"


def test_documents_never_leave_the_root(spark, tmp_path):
    from pelican.sinks.documents import write_documents

    root = tmp_path / "docs"
    # Made-up addresses, some of them trying to escape the target folder.
    docs = spark.createDataFrame([("a/b.json", "1"), ("../x.json", "2"), ("/abs.json", "3"), ("a/../c.json", "4")],
                                 "path string, text string")
    stored = {r.path: r.stored_as for r in write_documents(docs, str(root)).collect()}
    assert stored == {"a/b.json": "a/b.json", "../x.json": None, "/abs.json": None, "a/../c.json": "c.json"}
    assert (root / "a" / "b.json").read_text() == "1" and not (tmp_path / "x.json").exists()


def test_manifests_written_under_repo_and_path_latest_commit_wins(spark, tmp_path):
    from pelican.operators import manifests as M

    rows = [(1, "org/app", "k8s/deploy.yml", dt.datetime(2026, 1, 1), "image: app:v1.2.3"),
            (2, "org/app", "k8s/deploy.yml", dt.datetime(2026, 2, 1), "image: app:v1.2.4"),
            (3, "org/app", "k8s/other.yml", dt.datetime(2026, 2, 1), "image: latest")]
    df = spark.createDataFrame(rows, "manifest_id bigint, repo string, path string, committed_at timestamp_ntz, text string")
    written = {r.manifest_id: r.stored_as for r in M.write_changed(M.rewrite_tags(df, "v9.9.9"), str(tmp_path)).collect()}
    assert written == {2: "org/app/k8s/deploy.yml"}
    assert (tmp_path / "org" / "app" / "k8s" / "deploy.yml").read_text() == "image: app:v9.9.9"
