"""Webhook events: parse bodies, filter them, reshape them and bind run parameters.

Every function accepts a batch or a streaming DataFrame of landed deliveries
``(event_id, received_at, source, event_name, delivery_id, ref_sha, body)``. Bodies are parsed
once into a VARIANT and fields are read by path with their JSON type checked.

Rows that share an event id are copies. Jobs merge them after a body was parsed: then only fields
are shuffled, and no filter on a field can move below the merge, where it would parse bodies again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import run_name, short_sha
from ..functions.timestamps import parse_utc_instant, parse_utc_time

# Pull-request fields read from a webhook body: output name, JSON path and Spark type.
PR_FIELDS = (
    ("action", "$.action", "string"),
    ("pr_number", "$.pull_request.number", "bigint"),
    ("title", "$.pull_request.title", "string"),
    ("state", "$.pull_request.state", "string"),
    ("base_ref", "$.pull_request.base.ref", "string"),
    ("head_sha", "$.pull_request.head.sha", "string"),
    ("repo", "$.repository.full_name", "string"),
)

# What a pull request's history keeps of its last event.
PR_STATE = ("title", "state", "base_ref", "head_sha")

# Default pull-request filter: accepted actions, open state, base branch main.
PR_FILTER = {
    "action": ("opened", "edited", "reopened", "synchronize"),
    "state": ("open",),
    "base_ref": ("main",),
}

# Alert filter on the notification envelope: firing, critical, crypto-miner alert.
ALERT_STATUS = "firing"
ALERT_SEVERITY = "critical"
ALERT_NAME = "CryptoMinerDetected"

# Labels of the first alert that replace a notification's body.
FIRST_ALERT_LABELS = ("pod", "namespace", "instance", "container")

# Run names of pull-request test runs.
PR_RUN_PREFIX = "github-doubler-test-"

# The doubler's fixed assertion cases as (input, expected).
DOUBLER_CASES = (("2", "4"), ("4", "8"), ("0", "0"))

# Ordered response steps recorded for each accepted alert, and the condition on escalation.
RESPONSE_STEPS = ("capture-pod-data", "isolate-pod", "scan-image", "notify-team", "escalate", "cordon-node")
STEP_CONDITIONS = {"escalate": "scan-image not Succeeded"}

# Placeholder record given when the lookup does not concern a pull request.
NOT_A_PR = "0000"


def of_feed(df: DataFrame, source: str, name: str | None = None) -> DataFrame:
    cond = F.col("source") == source
    if name is not None:
        cond = cond & (F.col("event_name") == name)
    return df.where(cond)


def pr_events(df: DataFrame, source: str = "github", name: str = "example") -> DataFrame:
    """Pull-request deliveries of one feed with their fields read by declared path and type."""
    v = J.parse_object(F.col("body"))
    feed = of_feed(df, source, name).select("event_id", "received_at", v.alias("__v"))
    return feed.select("event_id", "received_at", F.col("__v").isNotNull().alias("valid"),
                       *[J.field(F.col("__v"), path, kind).alias(out) for out, path, kind in PR_FIELDS])


def match_fields(df: DataFrame, accepted: Mapping[str, Sequence[str]] = PR_FILTER,
                 regex: bool = False) -> DataFrame:
    """Keep rows whose every listed column holds one of its accepted values (exact by default).

    With ``regex`` the values are regular expressions matched against the whole text.
    """
    cond = F.lit(True)
    for col, values in accepted.items():
        if regex:
            pattern = "^(?:" + "|".join(f"(?:{v})" for v in values) + ")$"
            one = F.coalesce(F.col(col).rlike(pattern), F.lit(False))
        else:
            one = F.coalesce(F.col(col).isin(list(values)), F.lit(False))
        cond = cond & one
    return df.where(cond)


def bind_pr_parameters(df: DataFrame, *others: str) -> DataFrame:
    """One parameter record per accepted pull-request event: title, number, short hash, run name.

    Columns named in ``others`` are kept too.
    """
    return df.select("event_id", F.col("title").alias("pr_title"), "pr_number",
                     short_sha(F.col("head_sha")).alias("short_sha"),
                     run_name(PR_RUN_PREFIX, F.col("pr_number"), F.col("head_sha")).alias("run_name"), *others)


def alert_notifications(df: DataFrame, source: str = "alertmanager", name: str | None = "notify") -> DataFrame:
    """Alert notifications with the envelope fields used for filtering and the first alert's labels."""
    v = F.col("__v")
    feed = of_feed(df, source, name).select("event_id", J.parse_object(F.col("body")).alias("__v"))
    return feed.select("event_id", J.field(v, "$.status").alias("status"),
                       J.field(v, "$.commonLabels.severity").alias("severity"),
                       J.field(v, "$.commonLabels.alertname").alias("alertname"),
                       J.array_length(v, "$.alerts").alias("alerts"),
                       *[J.field(v, f"$.alerts[0].labels.{k}").alias(k) for k in FIRST_ALERT_LABELS])


def alert_passes() -> Column:
    return F.coalesce((F.col("status") == ALERT_STATUS) & (F.col("severity") == ALERT_SEVERITY)
                      & (F.col("alertname") == ALERT_NAME), F.lit(False))


def alert_filter(df: DataFrame) -> DataFrame:
    """Notifications that are firing, critical and for the miner alert, tested on the envelope."""
    return alert_notifications(df).dropDuplicates(["event_id"]).where(alert_passes())


def first_alert_labels(alerts: DataFrame) -> DataFrame:
    """Replace each passing notification by four labels of its first alert."""
    return alerts.where(F.col("alerts") > 0).select("event_id", *FIRST_ALERT_LABELS)


def extract_alert_paths(df: DataFrame) -> DataFrame:
    """Typed envelope and first-alert fields of every alert notification.

    ``reason`` says why a body can't be read, else it is null.
    """
    v = F.col("__v")
    feed = of_feed(df, "alertmanager").select("event_id", J.parse_object(F.col("body")).alias("__v"))
    fields = feed.select(
        "event_id",
        J.field(v, "$.status").alias("status"),
        J.field(v, "$.commonLabels.severity").alias("severity"),
        J.field(v, "$.commonLabels.alertname").alias("alertname"),
        J.array_length(v, "$.alerts").alias("n_alerts"),
        J.field(v, "$.alerts[0].startsAt").alias("first_starts_at"), J.field(v, "$.alerts[0].endsAt").alias("first_ends_at"),
        F.when(v.isNull(), "not one JSON object").alias("reason"))
    return (fields.dropDuplicates(["event_id"]).withColumn("first_starts_at", parse_utc_instant("first_starts_at"))
            .withColumn("first_ends_at", parse_utc_instant("first_ends_at")))


def explode_alerts(df: DataFrame) -> DataFrame:
    """One row per alert of every notification that parses, numbered from 1 in list order."""
    feed = of_feed(df, "alertmanager").select("event_id", J.parse_object(F.col("body")).alias("__v"))
    fields = F.transform(J.array_items(F.col("__v"), "$.alerts"), lambda a: F.struct(
        J.field(a, "$.status").alias("status"), J.field(a, "$.labels.alertname").alias("alertname"),
        J.field(a, "$.labels.severity").alias("severity"), J.field(a, "$.labels.pod").alias("pod"),
        J.field(a, "$.fingerprint").alias("fingerprint"), J.field(a, "$.startsAt").alias("starts_at")))
    items = feed.select("event_id", fields.alias("alerts")).dropDuplicates(["event_id"])
    return (items.select("event_id", F.posexplode("alerts").alias("i", "a"))
            .select("event_id", (F.col("i") + 1).cast("int").alias("pos"), "a.*"))


def pull_request_states(df: DataFrame) -> DataFrame:
    """The pull request that each delivery reports and its state then, one row per delivery.

    ``reason`` says why an event names no pull request, else it is null. Of a repeated delivery the
    event with the lowest id counts.
    """
    v = F.col("__v")
    read = of_feed(df, "github", "example").select(
        "delivery_id", "event_id", J.parse_object(F.col("body")).alias("__v")).select(
        "delivery_id", "event_id", v.isNull().alias("unreadable"),
        J.field(v, "$.repository.full_name").alias("repo"),
        J.field(v, "$.pull_request.number", "bigint").alias("pr_number"),
        J.field(v, "$.pull_request.updated_at").alias("updated_at"),
        *[J.field(v, path).alias(name) for name, path, _ in PR_FIELDS if name in PR_STATE])
    first = read.groupBy("delivery_id").agg(F.min_by(F.struct(*read.columns[1:]), "event_id").alias("e")).select("e.*")
    reason = (F.when(F.col("unreadable"), "not one JSON object").when(F.col("repo").isNull(), "no repository")
              .when(F.col("pr_number").isNull(), "no pull-request number").when(F.col("updated_at").isNull(), "no update time"))
    return first.withColumn("updated_at", parse_utc_time("updated_at")).withColumn("reason", reason).drop("unreadable")


def latest_pull_requests(states: DataFrame) -> DataFrame:
    """Each pull request as its last update left it, with its numbers of events and revisions."""
    last = F.max(F.struct("updated_at", "event_id", *PR_STATE)).alias("last")
    return states.groupBy("repo", "pr_number").agg(
        last, F.count("*").alias("events"), F.count_distinct("head_sha").alias("revisions"),
        F.min("updated_at").alias("first_at")).select(
        "repo", "pr_number", *[f"last.{c}" for c in PR_STATE], "events", "revisions", "first_at",
        F.col("last.updated_at").alias("last_at"))


def reported_alerts(df: DataFrame) -> DataFrame:
    """Every alert of every notification, with what identifies its incident.

    ``reason`` says why a body or an alert can't be used, else it is null; ``pos`` counts from 1
    and is null for a body.
    """
    v, a = F.col("__v"), F.col("a")
    bodies = of_feed(df, "alertmanager", "notify").select("event_id", "delivery_id", J.parse_object(F.col("body")).alias("__v"))
    items = bodies.select("event_id", "delivery_id", v.isNull().alias("unreadable"),
                          F.posexplode_outer(J.array_items(v, "$.alerts")).alias("i", "a"))
    alerts = items.where(F.col("unreadable") | F.col("i").isNotNull()).select(
        "event_id", "delivery_id", (F.col("i") + 1).alias("pos"), "unreadable",
        J.field(a, "$.fingerprint").alias("fingerprint"), parse_utc_instant(J.field(a, "$.startsAt")).alias("starts_at"),
        J.field(a, "$.labels.alertname").alias("alertname"), J.field(a, "$.labels.instance").alias("instance"),
        F.when(J.field(a, "$.status") == "resolved", parse_utc_instant(J.field(a, "$.endsAt"))).alias("resolved_at"))
    reason = (F.when(F.col("unreadable"), "not one JSON object").when(F.col("fingerprint").isNull(), "no fingerprint")
              .when(F.col("starts_at").isNull(), "no start time"))
    return alerts.withColumn("reason", reason).drop("unreadable")


def incidents(alerts: DataFrame) -> DataFrame:
    """One row per fingerprint and start: what it is about, who reported it, and its end if resolved."""
    merged = alerts.groupBy("fingerprint", "starts_at").agg(
        F.min("alertname").alias("alertname"), F.min("instance").alias("instance"),
        F.count_distinct("delivery_id").alias("deliveries"), F.max("resolved_at").alias("resolved_at"))
    return merged.withColumn("duration_s", F.timestamp_diff("SECOND", F.col("starts_at"), F.col("resolved_at")))


def notifications(df: DataFrame) -> DataFrame:
    """Alert notifications with when they came and what their envelope says."""
    v = F.col("__v")
    feed = of_feed(df, "alertmanager", "notify").select("event_id", "delivery_id", "received_at", J.parse_object(F.col("body")).alias("__v"))
    return feed.select("event_id", "delivery_id", "received_at", J.field(v, "$.status").alias("status"),
                       J.field(v, "$.commonLabels.severity").alias("severity"), J.field(v, "$.commonLabels.alertname").alias("alertname"))


def first_of_delivery(df: DataFrame) -> DataFrame:
    """Of each delivery the event with the lowest id."""
    others = [c for c in df.columns if c != "delivery_id"]
    return df.groupBy("delivery_id").agg(F.min_by(F.struct(*others), "event_id").alias("e")).select("delivery_id", "e.*")


def bursts(df: DataFrame, quiet: str = "1 hour") -> DataFrame:
    """Firing notifications of one alert, each at most ``quiet`` after the one before it.

    Two notifications in one window of that length always belong together. So they are first summed
    per window, and only those sums are put in order: their number depends on the time covered, not
    on how often an alert fires.
    """
    firing = df.where((F.col("status") == ALERT_STATUS) & F.col("alertname").isNotNull())
    sums = (firing.groupBy("alertname", F.window("received_at", quiet).alias("w"))
            .agg(F.min("received_at").alias("started_at"), F.max("received_at").alias("last_at"), F.count("*").alias("n"),
                 F.count_if(F.col("severity") == ALERT_SEVERITY).alias("severe")))
    order = Window.partitionBy("alertname").orderBy("started_at")
    before = F.lag("last_at").over(order)
    starts = F.when(before + F.expr(f"INTERVAL {quiet}") >= F.col("started_at"), 0).otherwise(1)
    return (sums.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(order)).groupBy("alertname", "burst")
            .agg(F.min("started_at").alias("started_at"), F.max("last_at").alias("last_at"),
                 F.sum("n").alias("notifications"), F.sum("severe").alias("critical")).drop("burst"))


def response_steps(flat: DataFrame) -> DataFrame:
    """Each accepted alert event expanded into its ordered response steps; nothing is executed."""
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step_no"), F.lit(s).alias("step"),
                               F.lit(STEP_CONDITIONS.get(s)).cast("string").alias("condition"))
                      for i, s in enumerate(RESPONSE_STEPS)])
    return flat.select("event_id", *FIRST_ALERT_LABELS, F.explode(steps).alias("s")).select(
        "event_id", F.col("s.step_no").cast("int").alias("step_no"), F.col("s.step").alias("step"),
        *FIRST_ALERT_LABELS, F.col("s.condition").alias("condition"))


def pr_lookup(df: DataFrame, is_pr: bool = True) -> DataFrame:
    """Pull requests of a fetched list whose head commit is the asked one, as five text fields.

    ``reason`` says why a body is no such list, else it is null.
    """
    feed = of_feed(df, "github-api", "pulls").select("event_id", "ref_sha", J.parse_array(F.col("body")).alias("__v"))

    def text(e, path):
        return F.coalesce(J.field(e, path, "bigint").cast("string"), J.field(e, path, "string"))

    if is_pr:
        matching = F.filter(J.array_items(F.col("__v")), lambda e: F.coalesce(J.field(e, "$.head.sha") == F.col("ref_sha"), F.lit(False)))
        found = F.transform(matching, lambda e: F.struct(
            text(e, "$.number").alias("number"), J.field(e, "$.head.sha").alias("sha"),
            J.field(e, "$.head.ref").alias("headref"), J.field(e, "$.base.sha").alias("base"),
            J.field(e, "$.base.ref").alias("baseref")))
    else:
        found = F.array(F.struct(*[F.lit(NOT_A_PR).alias(n) for n in ("number", "sha", "headref", "base", "baseref")]))
    reason = F.when(F.col("__v").isNull(), "not one JSON array")
    return feed.select("event_id", found.alias("prs"), reason.alias("reason")).dropDuplicates(["event_id"])


def route(df: DataFrame) -> DataFrame:
    """Tag each event with every handling branch whose condition holds, else ``unmatched``."""
    v = F.col("__v")

    def feed(source, name):
        return (F.col("source") == source) & (F.col("event_name") == name)

    fields = {name: J.field(v, path, kind) for name, path, kind in PR_FIELDS}
    accepted = feed("github", "example")
    for name, values in PR_FILTER.items():
        accepted = accepted & fields[name].isin(list(values))
    alert = (feed("alertmanager", "notify") & (J.field(v, "$.status") == ALERT_STATUS)
             & (J.field(v, "$.commonLabels.severity") == ALERT_SEVERITY)
             & (J.field(v, "$.commonLabels.alertname") == ALERT_NAME))
    branches = F.array_compact(F.array(
        F.when(accepted, "pr_trigger"), F.when(alert, "alert_response"),
        F.when(feed("github-api", "pulls") & J.array_items(v).isNotNull(), "pr_lookup")))
    tagged = (df.select("event_id", "source", "event_name", J.parse_value(F.col("body")).alias("__v"))
              .select("event_id", branches.alias("b")).dropDuplicates(["event_id"]))
    return tagged.select("event_id", F.explode(F.when(F.size("b") > 0, F.col("b"))
                                               .otherwise(F.array(F.lit("unmatched")))).alias("branch"))
