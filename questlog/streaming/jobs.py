"""Continuous and incremental jobs over landed responses.

Each job reads the landed tables as file streams (files are taken in
landing order) and keeps its stored tables current with ``foreachBatch``
merges into bucketed state tables. Progress is kept in the stream's
checkpoint, so a stopped job resumes at the first unprocessed file:
nothing is lost, and a replayed micro-batch changes nothing because every
merge is latest-wins or replace. The jobs here run with the
``availableNow`` trigger (process everything landed so far, then stop), which
is how an hourly or daily incremental run is scheduled; the same
definitions run continuously with a processing-time trigger.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questlog.functions.timefmt import hour_start
from questlog.operators import enrich, ingest, responses
from questlog.sources import schemas as S
from questlog.sources.landed import SOURCES, has_text, is_2xx, latest, usable_json
from questlog.sources.warehouse import state_root
from questlog.streaming.store import BucketedTable, bucket_of, latest_per_key


@dataclass(frozen=True)
class StreamSettings:
    """Where a job keeps its state, and how many landed files one micro-batch may take."""

    state_dir: str
    max_files_per_batch: int | None = None


MAX_FILE_AGE = "36500d"
STATE_FORMAT = "v1"  # bump when the layout of a job's state tables changes


def default_settings(spark: SparkSession, job: str, tables_dir: str) -> StreamSettings:
    """State under the session's checkpoint folder, one folder per job, state format and landing folder."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return StreamSettings(f"{state_root(spark)}/streams/{STATE_FORMAT}/{job}/{digest}")


def landed_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream; ``<name>.parquet`` may be one file or a folder of files.

    Files count however old they are. By default Spark skips files dated over a
    week before the newest one it has seen, which loses what lands late. The
    price is that the stream's log keeps every file name it has processed.
    """
    schema = S.RAW_SCHEMAS[name]
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}[.]parquet")


def run_available(stream: DataFrame, handle_batch, checkpoint: str) -> None:
    """Process everything landed so far in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _owned_state(spark: SparkSession, settings: StreamSettings) -> BucketedTable:
    schema = T.StructType([
        T.StructField("account_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType())])
    return BucketedTable(spark, f"{settings.state_dir}/tables/owned_responses", schema, ["account_id"])


def _owned_rows(state: DataFrame) -> DataFrame:
    """Owned-games rows from each account's latest usable response."""
    return ingest.owned_games(state.withColumn("status", F.lit(200)))


def stream_owned_games(spark: SparkSession, tables_dir: str, settings: StreamSettings | None = None) -> DataFrame:
    """Keep the owned-games table current as owned-games responses land.

    The state keeps each account's latest usable response; a newer one
    replaces all of the account's games, error rows never touch the state.
    """
    settings = settings or default_settings(spark, "stream_owned_games", tables_dir)
    state = _owned_state(spark, settings)
    source = SOURCES["raw_owned"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = latest(batch.filter(usable_json(source)), source.keys).select("account_id", "fetched_at", "body")
        state.merge(usable, latest_per_key(["account_id"]))

    stream = landed_stream(spark, tables_dir, "raw_owned", settings.max_files_per_batch)
    run_available(stream, handle, f"{settings.state_dir}/checkpoint")
    return _owned_rows(state.read())


ACHIEVEMENT_STATE = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("steam_appid", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType())])


def _achievement_state(spark: SparkSession, settings: StreamSettings) -> BucketedTable:
    return BucketedTable(spark, f"{settings.state_dir}/tables/achievement_responses", ACHIEVEMENT_STATE,
                         ["account_id", "steam_appid"])


def _counted_achievements(batch: DataFrame) -> DataFrame:
    source = SOURCES["raw_achievements"]
    counted = is_2xx() | (F.col("status") == source.no_data_status)
    return latest(batch.filter(counted), source.keys).select(*[f.name for f in ACHIEVEMENT_STATE.fields])


def stream_achievement_progress(spark: SparkSession, tables_dir: str,
                                settings: StreamSettings | None = None) -> DataFrame:
    """Keep achievement counts and progress current as achievement responses land (upsert by account and app)."""
    settings = settings or default_settings(spark, "stream_achievement_progress", tables_dir)
    state = _achievement_state(spark, settings)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.merge(_counted_achievements(batch), latest_per_key(["account_id", "steam_appid"]))

    stream = landed_stream(spark, tables_dir, "raw_achievements", settings.max_files_per_batch)
    run_available(stream, handle, f"{settings.state_dir}/checkpoint")
    return ingest.achievement_progress(state.read())


def _all_envelopes(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    frames = [responses.envelope(landed_stream(spark, tables_dir, name, max_files), name) for name in SOURCES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


HOURLY = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("outcome", T.StringType()), T.StructField("n_rows", T.LongType())])


def hourly_landing_outcomes(spark: SparkSession, tables_dir: str,
                            settings: StreamSettings | None = None) -> DataFrame:
    """Landed responses per source, UTC landing hour and outcome, counted as they land.

    The counts are a stateful streaming aggregation (exactly-once in the
    stream's state store); each micro-batch replaces the changed counts.
    No watermark: a late row is counted in its own hour however late it
    lands, and the state is one row per source, hour and outcome.
    """
    settings = settings or default_settings(spark, "hourly_landing_outcomes", tables_dir)
    table = BucketedTable(spark, f"{settings.state_dir}/tables/hourly_outcomes", HOURLY, ["source", "window_start"])
    counts = (_all_envelopes(spark, tables_dir, settings.max_files_per_batch)
              .groupBy("source", hour_start(F.col("fetched_at")).alias("window_start"), "outcome")
              .agg(F.count("*").alias("n_rows")))

    def replace(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("source", "window_start", "outcome", "n_rows").checkpoint()
        buckets = table.touched_buckets(changed)
        keys = ["source", "window_start", "outcome"]
        table.rewrite_buckets(
            buckets,
            lambda bs: table.stored_buckets(bs).join(changed.select(*keys), keys, "left_anti").unionByName(changed))

    query = (counts.writeStream.outputMode("update").foreachBatch(replace)
             .option("checkpointLocation", f"{settings.state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()


REJECTS = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType())])
ACCEPTED = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType())])


def stream_rejected_responses(spark: SparkSession, tables_dir: str,
                              settings: StreamSettings | None = None) -> DataFrame:
    """Quarantine unusable responses as they land, with a superseded flag that turns true
    once a later accepted response of the same key lands.

    Two keyed tables are merged per micro-batch: the rejected rows (each
    once) and, per key, the latest accepted landing time. The flag is their join.
    """
    settings = settings or default_settings(spark, "stream_rejected_responses", tables_dir)
    rejects = BucketedTable(spark, f"{settings.state_dir}/tables/rejects", REJECTS, ["source", "key"])
    accepted = BucketedTable(spark, f"{settings.state_dir}/tables/accepted", ACCEPTED, ["source", "key"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = responses.rejection_reason(batch).checkpoint()
        rejects.merge(judged.filter(F.col("reason").isNotNull())
                      .select("source", "key", "status", "fetched_at", "reason"),
                      lambda rows: rows.dropDuplicates(["source", "key", "fetched_at"]))
        accepted.merge(judged.filter(F.col("reason").isNull())
                       .groupBy("source", "key").agg(F.max("fetched_at").alias("fetched_at")),
                       latest_per_key(["source", "key"]))

    run_available(_all_envelopes(spark, tables_dir, settings.max_files_per_batch), handle,
                  f"{settings.state_dir}/checkpoint")
    latest_ok = accepted.read().withColumnRenamed("fetched_at", "_latest_ok")
    return (rejects.read().join(latest_ok, ["source", "key"], "left")
            .select("source", "key", "status", "fetched_at", "reason",
                    F.coalesce(F.col("_latest_ok") > F.col("fetched_at"), F.lit(False)).alias("superseded")))


CATALOG_STATE = T.StructType([
    T.StructField("igdb_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())])


def incremental_catalog_upsert(spark: SparkSession, tables_dir: str,
                               settings: StreamSettings | None = None) -> DataFrame:
    """Upsert catalog records landed since the last run into the stored catalog by game id.

    A usable record replaces the stored one only when it landed later;
    unusable rows change nothing.
    """
    settings = settings or default_settings(spark, "incremental_catalog_upsert", tables_dir)
    state = BucketedTable(spark, f"{settings.state_dir}/tables/catalog_responses", CATALOG_STATE, ["igdb_id"])
    source = SOURCES["raw_catalog"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = latest(batch.filter(usable_json(source)), source.keys)
        state.merge(usable.select(*[f.name for f in CATALOG_STATE.fields]), latest_per_key(["igdb_id"]))

    run_available(landed_stream(spark, tables_dir, "raw_catalog", settings.max_files_per_batch), handle,
                  f"{settings.state_dir}/checkpoint")
    return ingest.catalog_games(state.read())


PAGE_STATE = T.StructType([
    T.StructField("steam_appid", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()), T.StructField("html", T.StringType())])


def incremental_library_upsert(spark: SparkSession, tables_dir: str,
                               settings: StreamSettings | None = None) -> DataFrame:
    """Merge newly landed owned, achievement and store-page responses into the stored library.

    Each micro-batch updates three keyed response tables (latest usable per
    key) and then rebuilds only the library buckets (by account) that can
    have changed: accounts with a new owned or achievement response, and
    accounts holding an app whose store page changed. Games missing from an
    account's newer owned response disappear with the rebuild.
    """
    settings = settings or default_settings(spark, "incremental_library_upsert", tables_dir)
    owned = _owned_state(spark, settings)
    achievements = _achievement_state(spark, settings)
    pages = BucketedTable(spark, f"{settings.state_dir}/tables/store_pages", PAGE_STATE, ["steam_appid"])
    library_schema = T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, t in S.LIBRARY_COLUMNS])
    library = BucketedTable(spark, f"{settings.state_dir}/tables/steam_library", library_schema, ["account_id"])
    owned_source, page_source = SOURCES["raw_owned"], SOURCES["raw_store_pages"]

    def library_rows(accounts: DataFrame) -> DataFrame:
        games = _owned_rows(owned.read().join(accounts, "account_id", "left_semi"))
        with_progress = enrich.enrich_achievements(games, ingest.achievement_progress(achievements.read()))
        return enrich.steam_table(with_progress, ingest.store_page_facts(pages.read()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        new_owned = latest(batch.filter((F.col("_source") == "raw_owned") & usable_json(owned_source)),
                           ["account_id"]).select("account_id", "fetched_at", "body")
        new_ach = _counted_achievements(batch.filter(F.col("_source") == "raw_achievements"))
        new_pages = latest(batch.filter((F.col("_source") == "raw_store_pages") & is_2xx() & has_text("html")),
                           ["steam_appid"]).select("steam_appid", "fetched_at", "status", "html")
        owned.merge(new_owned, latest_per_key(["account_id"]))
        achievements.merge(new_ach, latest_per_key(["account_id", "steam_appid"]))
        pages.merge(new_pages, latest_per_key(["steam_appid"]))
        holders = (_owned_rows(owned.read()).join(new_pages.select("steam_appid"), "steam_appid", "left_semi")
                   .select("account_id"))
        touched = new_owned.select("account_id").unionByName(new_ach.select("account_id")).unionByName(holders)
        buckets = library.touched_buckets(touched)
        library.rewrite_buckets(buckets, lambda bs: library_rows(
            owned.read().select("account_id").filter(bucket_of(["account_id"], library.n_buckets).isin(bs))))

    def tagged(name: str) -> DataFrame:
        raw = landed_stream(spark, tables_dir, name, settings.max_files_per_batch)
        cols = {"account_id": T.LongType(), "steam_appid": T.LongType(), "status": T.IntegerType(),
                "fetched_at": T.TimestampType(), "body": T.StringType(), "html": T.StringType()}
        return raw.select(F.lit(name).alias("_source"),
                          *[(F.col(c) if c in raw.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()])

    union = tagged("raw_owned").unionByName(tagged("raw_achievements")).unionByName(tagged("raw_store_pages"))
    run_available(union, handle, f"{settings.state_dir}/checkpoint")
    return library.read()


_SPARK_TYPES = {
    "bigint": T.LongType(), "string": T.StringType(), "boolean": T.BooleanType(), "double": T.DoubleType(),
    "timestamp": T.TimestampType(), "int": T.IntegerType(), "array<string>": T.ArrayType(T.StringType()),
}
