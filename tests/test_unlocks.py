"""Achievement reports on made-up responses, worked out by hand."""

from __future__ import annotations

import datetime as dt

from questlog.operators.unlocks import achievement_rarity, achievement_years
from questlog.sources.schemas import RAW_SCHEMAS
from tests.tables import at, js


def day(*date, hour=12):
    return int(dt.datetime(*date, hour, tzinfo=dt.timezone.utc).timestamp())


def body(*achievements, success=True):
    return js({"playerstats": {"success": success, "achievements": [
        {"apiname": name, "achieved": achieved, "unlocktime": time} for name, achieved, time in achievements]}})


def raw(spark, rows):
    schema = RAW_SCHEMAS["raw_achievements"]
    names = [f.split()[0] for f in schema.split(", ")] if isinstance(schema, str) else schema.fieldNames()
    keyed = [dict(zip(("account_id", "steam_appid", "status", "fetched_at", "body"), r)) for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in keyed], schema)


def test_rarity(spark):
    rows = [(1, 10, 200, at(1), body(("a", 1, 5), ("b", 1, 5))), (1, 10, 200, at(2), body(("a", 0, 0), ("b", 1, 5), ("b", 0, 0), (None, 1, 5))),
            (2, 10, 200, at(1), body(("a", 0, 0), ("A", 1, 5), ("b", 0, 0))), (2, 10, 200, at(1), body(("a", 0, 0), ("A", 1, 5), ("b", 0, 0))),
            (3, 10, 200, at(1), body(("b", 1, 5))), (3, 10, 400, at(2), None),  # the later answer says that there is no data
            (4, 10, 200, at(1), body(("b", 1, 5))), (4, 10, 500, at(2), None),
            (5, 10, 200, at(1), body(("b", 1, 5), success=False)), (6, 10, 200, at(1), body(("b", 1, 5)) + "<html>"), (7, 10, 200, at(1), None)]
    found = {(r[0], r[1]): tuple(r[2:]) for r in achievement_rarity(raw(spark, rows)).collect()}
    assert found == {(10, "a"): (2, 0, 0.0), (10, "A"): (1, 1, 100.0), (10, "b"): (3, 2, 2 / 3 * 100)}
    assert achievement_rarity(raw(spark, [])).count() == 0


def test_years(spark):
    rows = [(1, 10, 200, at(1), body(("a", 1, day(2024, 12, 30)), ("b", 1, day(2024, 12, 31, hour=23)), ("c", 1, day(2025, 1, 1, hour=0)),
                                     ("c", 1, day(2025, 6, 1)), ("d", 0, day(2025, 1, 2)), ("e", 1, 0), (None, 1, day(2025, 1, 2)))),
            (1, 9, 200, at(1), body(("a", 1, day(2024, 12, 29)), ("b", 1, day(2024, 12, 29)), ("c", 1, day(2024, 3, 1)))),
            (1, 8, 200, at(1), body(("a", 1, day(2025, 1, 2)), ("b", 1, day(2025, 1, 4)))),
            (2, 8, 200, at(1), body(("a", 1, day(2025, 1, 2)))), (2, 8, 200, at(3), body(("a", 0, 0)))]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = sorted(map(tuple, achievement_years(raw(spark, rows + rows[:1])).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [(1, 2024, 5, 2, 9, 3), (1, 2025, 3, 2, 8, 2)]
