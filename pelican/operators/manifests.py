"""Deployment manifests: version tags rewritten, and images compared between versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import count_pattern, replace_pattern
from ..sinks.documents import write_manifests
from .series import with_previous

# A version tag: lower-case v, then three dot-separated digit runs (greedy, no word boundary).
VERSION_TAG = r"v[0-9]+\.[0-9]+\.[0-9]+"


def rewrite_tags(manifests: DataFrame, new_tag: str, pattern: str = VERSION_TAG) -> DataFrame:
    """Replace every tag with ``new_tag`` (inserted literally) and count the replacements."""
    return manifests.select("manifest_id", "repo", "path", "committed_at",
                            count_pattern(F.col("text"), pattern).alias("replaced"),
                            replace_pattern(F.col("text"), pattern, new_tag).alias("text"))


def write_changed(rewritten: DataFrame, root: str) -> DataFrame:
    """Write each changed manifest's text back under ``<root>/<repo>/<path>``.

    Lazy: returns ``(manifest_id, stored_as, size)`` for the written files.
    """
    return write_manifests(rewritten.where(F.col("replaced") > 0), root)


def container_images(text: Column) -> Column:
    """The images in a manifest's text by container name, as a map.

    ``- name: X`` opens an entry and ``image: Y`` gives the last opened one its image; a later image
    of a name replaces an earlier one. Entries without an image are left out.
    """
    def rest(line: Column, start: str) -> Column:
        return F.regexp_extract(line, f"(?s)^{start}: +([^ ].*)$", 1)

    none = F.create_map().cast("map<string,string>")
    begin = F.struct(F.lit("").alias("name"), none.alias("images"))

    def read(state: Column, line: Column) -> Column:
        name, image = rest(line, "- name"), rest(line, "image")
        given = (image != "") & (state["name"] != "")
        others = F.map_filter(state["images"], lambda k, _: k != state["name"])
        return F.struct(F.when(name != "", name).otherwise(state["name"]).alias("name"),
                        F.when(given, F.map_concat(others, F.create_map(state["name"], image))).otherwise(state["images"]).alias("images"))

    lines = F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line.rlike("^(- name|image): "))
    return F.aggregate(lines, begin, read, lambda state: state["images"])


def image_changes(manifests: DataFrame) -> DataFrame:
    """Containers whose image differs from the version before, for every version of a manifest.

    Versions share repository and path and follow each other by commit time, then id.
    """
    versions = manifests.select("manifest_id", "repo", "path", "committed_at", container_images(F.col("text")).alias("images"))
    linked = with_previous(versions, ["repo", "path"], ["committed_at", "manifest_id"], ["images"], F.date_trunc("month", "committed_at"))
    before = F.coalesce("previous.images", F.create_map().cast("map<string,string>"))
    named = F.explode(F.array_union(F.map_keys("images"), F.map_keys("before"))).alias("container")
    rows = (linked.withColumn("before", before).select("*", named)
            .withColumn("old_image", F.try_element_at("before", F.col("container"))).withColumn("new_image", F.try_element_at("images", F.col("container"))))
    change = F.when(F.col("old_image").isNull(), "added").when(F.col("new_image").isNull(), "removed").otherwise("changed")
    return (rows.where(~F.equal_null("old_image", "new_image"))
            .select("manifest_id", "container", "repo", "path", "committed_at", change.alias("change"), "old_image", "new_image"))
