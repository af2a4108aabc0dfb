"""Similar games against all pairs, and play activity worked out by hand."""

from __future__ import annotations

import random

import pytest

from questlog.operators.activity import play_activity
from questlog.operators.positions import with_positions
from questlog.sources.schemas import RAW_SCHEMAS
from tests.tables import at, js


def test_play_activity_between_fetches(spark):
    def body(*played):
        return js({"response": {"games": [{"appid": a, "playtime_forever": p} for a, p in played]}})

    rows = [(1, 200, at(1), body((10, 60), (11, 5))), (1, 200, at(2), body((10, 60), (12, 30), (12, 20), (None, 9))),
            (1, 200, at(2), body((10, 60), (12, 30), (12, 20), (None, 9))),  # repeated
            (1, 500, at(3), None), (1, 200, at(4), js({"response": {}})), (1, 200, at(5), body((11, 25), (10, None), (12, 10))),
            (1, 200, at(6), body((10, 90), (12, 15))), (2, 200, at(1), body((10, 500)))]
    found = play_activity(spark.createDataFrame(reversed(rows), RAW_SCHEMAS["raw_owned"])).collect()
    minutes = lambda t: round((t.timestamp() - at(0).timestamp()) / 60)
    assert sorted((r.account_id, r.steam_appid, minutes(r.from_time), minutes(r.to_time), r.minutes_played) for r in found) == [
        (1, 10, 2, 6, 30), (1, 11, 1, 5, 20), (1, 12, 1, 2, 30), (1, 12, 5, 6, 5)]


def test_positions_are_places_in_each_group(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]) if i % 2 else "a", rng.randint(0, 300)) for i in range(900)]
    placed = with_positions(spark.createDataFrame(rows, "g string, v int").repartition(6), ["g"], ["v"]).collect()
    for group in ("a", "b", None):
        mine = sorted((r.position, r.v) for r in placed if r.g == group)
        assert mine == list(enumerate(sorted(v for g, v in rows if g == group)))
