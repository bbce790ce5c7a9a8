"""Image changes between manifest versions against a plain reading of their lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pelican.operators.manifests import image_changes
from pelican.plans import checks

from .conftest import data_dir


def images(text: str) -> dict[str, str]:
    name, found = None, {}
    for line in text.split("\n"):
        line = line.strip(" ")
        for start in ("- name: ", "image: "):
            rest = line[len(start):].strip(" ")
            if line.startswith(start) and rest:
                if start == "image: " and name:
                    found[name] = rest
                elif start == "- name: ":
                    name = rest
    return found


def changes(rows) -> set[tuple]:
    before, found = {}, set()
    for r in sorted(rows, key=lambda r: (r.committed_at, r.manifest_id)):
        old, new = before.get((r.repo, r.path), {}), images(r.text)
        before[r.repo, r.path] = new
        for name in old.keys() | new.keys():
            if old.get(name) != new.get(name):
                kind = "added" if name not in old else "removed" if name not in new else "changed"
                found.add((r.manifest_id, name, r.repo, r.path, r.committed_at, kind, old.get(name), new.get(name)))
    return found


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_image_changes(spark, sample):
    folder = os.path.join(data_dir(), sample)
    want = changes(spark.read.parquet(f"{folder}/manifests.parquet").collect())
    got = checks.deployment_changes(spark, folder).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_odd_manifest_lines(spark):
    # Made-up manifests: an image before any name, a name without image, one named twice, odd spacing.
    texts = ["image: lost\n  - name: web  \n image:  a:1\n- name: idle\n- name: web\nimage: a:2\nimage:\n- name:\n image: a:3 ", "", "- name: web\nimage: b\r\n- name:x\nimage: c"]
    rows = [(i, "r", "p", dt.datetime(2026, 1 + i, 1), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "manifest_id long, repo string, path string, committed_at timestamp_ntz, text string")
    got = [tuple(r)[0:2] + tuple(r)[5:] for r in image_changes(df).orderBy("manifest_id").collect()]
    assert got == [(0, "web", "added", None, "a:3"), (1, "web", "removed", "a:3", None), (2, "web", "added", None, "c")]
