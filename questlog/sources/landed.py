"""Landed responses: reading the raw tables and choosing which response counts.

A collector lands every HTTP response it receives in a ``raw_*`` table: the
request key, the HTTP ``status``, the landing time ``fetched_at`` and the
response text. Keys are fetched more than once (retries, refreshes, exact
repeats), so every job first decides, per key, which landed row it uses.
That choice is a ``row_number() = 1`` window over the key ordered by
``fetched_at``; Spark plans it as a ``WindowGroupLimit`` that already drops
older rows on the map side, before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.sources.schemas import PLAIN_SCHEMAS, RAW_SCHEMAS


_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@dataclass(frozen=True)
class Source:
    """A landed-response table: its request key, text column and no-data status."""

    name: str
    keys: tuple[str, ...]
    text: str = "body"
    no_data_status: int | None = None

    @property
    def is_html(self) -> bool:
        return self.text == "html"


SOURCES: dict[str, Source] = {
    s.name: s
    for s in (
        Source("raw_owned", ("account_id",)),
        Source("raw_wishlist", ("account_id", "page")),
        Source("raw_achievements", ("account_id", "steam_appid"), no_data_status=400),
        Source("raw_store_pages", ("steam_appid",), text="html"),
        Source("raw_played", ("account_id", "page")),
        Source("raw_trophies", ("account_id", "ps_np_title_id")),
        Source("raw_catalog", ("igdb_id",)),
    )
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed or plain table with its declared schema.

    Response texts are parsed right after the scan, with one task per split. For
    tables that land as a few large row groups, set ``questlog.landed.partitions``
    in the session: landed rows are then dealt to that many tasks first.
    """
    schema = RAW_SCHEMAS.get(name) or PLAIN_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get("questlog.landed.partitions", None)
    return df.repartition(int(partitions)) if partitions and name in RAW_SCHEMAS else df


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Within this block, scans are dealt to tasks in small splits.

    Response texts take many times their stored size to parse. With splits of
    the usual size there are hardly more tasks than cores, and most cores are
    idle while the last tasks run.
    """
    before = spark.conf.get(_SPLIT_BYTES)
    spark.conf.set(_SPLIT_BYTES, "16m")
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_BYTES, before)


def is_2xx(status: Column | str = "status") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return status.between(200, 299)


def is_json(text: Column | str) -> Column:
    """True when the text is one well-formed JSON value and nothing else (NULL and '' are not).

    Spark's JSON functions stop reading at the end of the first value. So the
    text is read inside brackets and inside braces, which anything after the
    value breaks at least once. Both checks stream through the text.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull(),
        F.lit(False))


_SEAL = "_questlog_end_of_text"


def with_json(rows: DataFrame, text: str, fields: str) -> DataFrame:
    """Adds ``is_json``, as the function of that name says it, and ``json``: the text read as a struct of ``fields``.

    ``json`` is NULL unless the text is one JSON value. The text is read once,
    as the only element of a list that a second, known list follows: whatever
    comes after its first value changes the lists or hides the second one.
    Only texts that don't pass this way are read by `is_json` as well.
    """
    record = f"struct<{_SEAL}: boolean, {fields}>"
    sealed = F.from_json(F.concat(F.lit("[["), F.col(text), F.lit(f'],[{{"{_SEAL}":true}}]]')), f"array<array<{record}>>")
    value = F.get(F.get("_sealed", F.lit(0)), F.lit(0))
    is_whole = F.coalesce((F.size("_sealed") == 2) & (F.size(F.get("_sealed", F.lit(0))) == 1) & value.isNotNull()
                          & F.get(F.get("_sealed", F.lit(1)), F.lit(0))[_SEAL] & ~F.contains(F.col(text), F.lit(_SEAL)), F.lit(False))
    return (rows.withColumn("_sealed", sealed)
            .withColumn("is_json", F.when(is_whole, F.lit(True)).otherwise(is_json(text)))
            .withColumn("json", F.when(is_whole, value).when(F.col("is_json"), F.from_json(text, record))).drop("_sealed"))


def has_text(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.length(text) > 0, F.lit(False))


def key_text(source: Source) -> Column:
    """The request key as text: key columns in table order joined by '/'."""
    return F.concat_ws("/", *[F.col(k).cast("string") for k in source.keys])


def outcome(source: Source) -> Column:
    """'usable' for 2xx, 'no_data' for the source's no-data status, else 'error'."""
    routed = F.when(is_2xx(), F.lit("usable"))
    if source.no_data_status is not None:
        routed = routed.when(F.col("status") == source.no_data_status, F.lit("no_data"))
    return routed.otherwise(F.lit("error"))


def usable_json(source: Source) -> Column:
    """The standard 'usable' test: a 2xx status and a JSON body."""
    return is_2xx() & is_json(source.text)


def latest(df: DataFrame, keys: list[str] | tuple[str, ...], condition: Column | None = None,
           order: str = "fetched_at") -> DataFrame:
    """Per key, the row with the greatest ``order`` among rows meeting ``condition``.

    Rows with equal key and landing time are exact copies, so the pick is
    deterministic whatever order the rows arrive in.
    """
    if condition is not None:
        df = df.filter(condition)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")
