"""Stored tables change only through complete, published versions."""

from __future__ import annotations

import pytest

from questlog.operators import constraints
from questlog.plans import table_jobs
from questlog.sources.warehouse import Warehouse
from tests.tables import at, js, write_tables


def owned(*apps):
    return js({"response": {"games": [{"appid": a, "name": f"app {a}", "playtime_forever": 1, "rtime_last_played": 0}
                                      for a in apps]}})


def test_failed_refresh_keeps_previous_tables(spark, tmp_path):
    # Made-up landings: a clean one, then one whose response lists an app twice.
    good = write_tables(spark, str(tmp_path / "good"), {"raw_owned": [(1, 200, at(0), owned(10, 11))]})
    bad = write_tables(spark, str(tmp_path / "bad"), {"raw_owned": [(1, 200, at(0), owned(10, 10))]})
    root = str(tmp_path / "warehouse")
    table_jobs.refresh_warehouse(spark, good, root)
    store = Warehouse(spark, root)
    before = {t: sorted(map(tuple, store.read(t).collect())) for t in table_jobs.TABLES}
    with pytest.raises(constraints.ConstraintViolation):
        table_jobs.refresh_warehouse(spark, bad, root)
    after = {t: sorted(map(tuple, store.read(t).collect())) for t in table_jobs.TABLES}
    assert after == before
    assert [r["steam_appid"] for r in store.read("steam_library").collect()] in ([10, 11], [11, 10])


def test_partial_write_is_never_read(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "warehouse"))
    version, _ = store.commit({"t": spark.createDataFrame([(1,)], "x int")})
    # A version folder without a manifest, as a stopped job would leave it.
    spark.createDataFrame([(2,)], "x int").write.parquet(f"{store.root}/tables/99999999999999999999-stopped/t")
    assert store.current_version("t") == version
    assert [r["x"] for r in store.read("t").collect()] == [1]
