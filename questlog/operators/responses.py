"""Response routing, quarantine and the choice of counted response, across all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.sources.landed import SOURCES, has_text, is_2xx, is_json, key_text, outcome


def envelope(raw: DataFrame, source_name: str) -> DataFrame:
    """A source's rows in the common shape: source, key, status, fetched_at, outcome, body_ok.

    Rows that were parsed already say themselves whether they had a body and a usable one.
    """
    source = SOURCES[source_name]
    if source.text in raw.columns:
        body_ok = has_text(source.text) if source.is_html else is_json(source.text)
        has_body = has_text(source.text)
    else:
        body_ok, has_body = F.col("body_ok"), F.col("has_body")
    return raw.select(
        F.lit(source.name).alias("source"),
        key_text(source).alias("key"),
        "status", "fetched_at",
        outcome(source).alias("outcome"),
        body_ok.alias("body_ok"),
        has_body.alias("has_body"),
    )


def all_envelopes(raws: dict[str, DataFrame]) -> DataFrame:
    """Every landed row of every source, repeated rows included."""
    frames = [envelope(raws[name], name) for name in SOURCES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def route_by_status(envelopes: DataFrame) -> DataFrame:
    return envelopes.select("source", "key", "status", "fetched_at", "outcome")


def rejection_reason(envelopes: DataFrame) -> DataFrame:
    """Adds ``reason``: 'status' outside 2xx (except no-data), 'body' for a 2xx with an unusable body."""
    reason = (F.when(F.col("outcome") == "error", F.lit("status"))
              .when((F.col("outcome") == "usable") & ~F.col("body_ok"), F.lit("body")))
    return envelopes.withColumn("reason", reason)


def rejected_responses(envelopes: DataFrame) -> DataFrame:
    """Distinct rejected rows, each flagged ``superseded`` when a later accepted row of its key exists."""
    routed = rejection_reason(envelopes)
    latest_accepted = F.max(F.when(F.col("reason").isNull(), F.col("fetched_at"))).over(
        Window.partitionBy("source", "key"))
    return (routed.withColumn("_latest_ok", latest_accepted)
            .filter(F.col("reason").isNotNull())
            .select("source", "key", "status", "fetched_at", "reason",
                    F.coalesce(F.col("_latest_ok") > F.col("fetched_at"), F.lit(False)).alias("superseded"))
            .distinct())


def latest_responses(envelopes: DataFrame) -> DataFrame:
    """Per source and key: landing time and status of the latest 2xx response with a body, and fetch count.

    One grouped aggregation: ``max_by`` picks the status, and distinct landing
    times count distinct rows (rows equal in key and time are copies).
    """
    good = is_2xx() & F.col("has_body")
    return (envelopes.groupBy("source", "key").agg(
        F.max(F.when(good, F.col("fetched_at"))).alias("fetched_at"),
        F.max_by(F.when(good, F.col("status")), F.when(good, F.col("fetched_at"))).alias("status"),
        F.count_distinct("fetched_at").alias("n_fetches"),
    ).filter(F.col("fetched_at").isNotNull())
        .select("source", "key", "fetched_at", F.col("status").cast("int").alias("status"), "n_fetches"))
