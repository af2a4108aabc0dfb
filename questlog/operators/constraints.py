"""NOT NULL and UNIQUE checks on candidate rows, run before any stored table is replaced."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRules:
    """The key of one stored table, its columns without NULLs and whether the key is unique."""

    table: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: bool = False


RULES = {
    "steam_library": TableRules("steam_library", ("account_id", "steam_appid"),
                                ("steam_appid", "title"), unique=True),
    "steam_wishlist": TableRules("steam_wishlist", ("account_id", "steam_appid"),
                                 ("steam_appid", "title"), unique=True),
    "ps_played_titles": TableRules("ps_played_titles", ("account_id", "ps_np_title_id"), ("ps_np_title_id",)),
    "igdb_data": TableRules("igdb_data", ("igdb_id",), unique=True),
}

def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def violations(df: DataFrame, rules: TableRules) -> DataFrame:
    """One row per violated rule and offending key, with the number of rows involved.

    All rules of a table are judged on one aggregation by its key.
    """
    keys = df.groupBy(*rules.key).agg(
        F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in rules.not_null])

    def found(rule: str, columns: list[str], n_rows: F.Column) -> F.Column:
        return F.struct(F.lit(rule).alias("rule"), _key_text(columns).alias("key"), n_rows.alias("n_rows"))

    judged = [found(f"not_null:{c}", [k for k in rules.key if k != c], F.col(f"_null_{c}")) for c in rules.not_null]
    if rules.unique:
        complete = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in rules.key])
        repeated = F.when(complete & (F.col("_rows") > 1), F.col("_rows")).otherwise(F.lit(0))
        judged.append(found("unique:" + ",".join(rules.key), list(rules.key), repeated))
    return (keys.select(F.explode(F.filter(F.array(*judged), lambda v: v["n_rows"] > 0)).alias("v"))
            .select(F.lit(rules.table).alias("table_name"), "v.rule", "v.key", "v.n_rows"))


def check_constraints(candidates: dict[str, DataFrame]) -> DataFrame:
    """Violations of every table's rules, over the given candidate rows."""
    return reduce(DataFrame.unionByName, [violations(df, RULES[table]) for table, df in candidates.items()])


class ConstraintViolation(RuntimeError):
    """Raised to stop a refresh when candidate rows break a NOT NULL or UNIQUE rule."""


def assert_no_violations(found: DataFrame) -> None:
    sample = found.limit(20).collect()
    if sample:
        listed = "; ".join(f"{r['table_name']} {r['rule']} {r['key']} ({r['n_rows']} rows)" for r in sample)
        raise ConstraintViolation(f"constraint violations, refresh stopped: {listed}")
