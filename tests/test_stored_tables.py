"""Stored tables are read as one version and stay equal to a full rebuild, however their rows land."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from questlog.plans import stored_jobs, table_jobs
from questlog.plans.context import Landing
from questlog.sources.landed import SOURCES
from questlog.sources.warehouse import Warehouse, stored_tables_root
from tests.compare import diff, spark_rows
from tests.tables import at, js, write_tables


def _differences(spark, full: Warehouse, merged: Warehouse) -> dict[str, str]:
    found = {name: diff(spark_rows(full.read(name))[1], spark_rows(merged.read(name))[1])
             for name in [*table_jobs.TABLES, *(f"rejected_{s}" for s in SOURCES)]}
    return {name: text for name, text in found.items() if text}


def test_merged_batches_equal_a_rebuild(spark, odd, tmp_path, monkeypatch):
    table_jobs.refresh_warehouse(spark, odd, f"{tmp_path}/full")
    full, merged = Warehouse(spark, f"{tmp_path}/full"), Warehouse(spark, f"{tmp_path}/merged")
    land = Landing(spark, odd)
    # Rows are dealt by hash, so that many land after newer ones; a third of them lands twice.
    part = F.pmod(F.xxhash64("fetched_at"), F.lit(3))
    batches = [{name: land.raw(name).filter(part.isin(*parts)) for name in SOURCES} for parts in ([2, 0], [1, 0])]
    first = stored_jobs.merge_landed(spark, odd, batches[0], None, warehouse_root=merged.root)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            stored_jobs.merge_landed(spark, odd, batches[1], first, warehouse_root=merged.root)
    assert merged.current_version("steam_library") == first
    second = stored_jobs.merge_landed(spark, odd, batches[1], first, warehouse_root=merged.root)
    assert _differences(spark, full, merged) == {}
    for name, keys in stored_jobs.TABLE_KEYS.items():
        old, new = ({tuple(map(str, (r[k] for k in keys))): r for r in merged.read(name, v).collect()} for v in (first, second))
        counted = stored_jobs.table_changes(merged, name, first, second).first()
        assert tuple(counted) == (name, len(new), len(new.keys() - old.keys()),
                                  sum(old[k] != new[k] for k in old.keys() & new.keys()), len(old.keys() - new.keys()))


def test_updates_go_on_where_the_last_one_ended(spark, odd, tmp_path):
    table_jobs.refresh_warehouse(spark, odd, f"{tmp_path}/full")
    report = stored_jobs.incremental_warehouse_refresh(spark, odd, warehouse_root=f"{tmp_path}/merged").collect()
    assert [r.table_name for r in report] == table_jobs.TABLES
    assert _differences(spark, Warehouse(spark, f"{tmp_path}/full"), Warehouse(spark, f"{tmp_path}/merged")) == {}


def test_lookups_follow_the_last_refresh(spark, tmp_path):
    owned = lambda *apps: js({"response": {"games": [{"appid": a, "name": f"Game {a}", "playtime_forever": 5} for a in apps]}})
    page = "<html></html>"
    rows = {"raw_owned": [(1, 200, at(1), owned(10, 11, 12)), (2, 200, at(1), owned(10))],
            "raw_achievements": [(1, 10, 500, at(2), None), (1, 10, 500, at(2), None), (1, 10, 503, at(1), None), (1, 11, 400, at(1), "x"),
                                 (2, 10, 200, at(1), js({"playerstats": {}})), (2, 10, 500, at(9), None)],
            "raw_store_pages": [(10, 200, at(1), page), (11, 200, at(1), "")],
            "websites": [(1, 7, "https://store/app/10", 13)]}
    folder = write_tables(spark, f"{tmp_path}/landed", rows)
    expected = {("raw_achievements", "1/10", 2, 500), ("raw_achievements", "1/12", 0, None),
                ("raw_store_pages", "11", 1, 200), ("raw_store_pages", "12", 0, None), ("raw_catalog", "7", 0, None)}
    assert {tuple(r) for r in stored_jobs.missing_lookups(spark, folder).collect()} == expected
    version = Warehouse(spark, stored_tables_root(spark, folder)).newest_version(table_jobs.TABLES)
    # Libraries that land later count after the next refresh only; answers count at once.
    write_tables(spark, folder, rows | {"raw_owned": [(1, 200, at(5), owned(99))],
                                        "raw_store_pages": [(10, 200, at(1), page), (12, 200, at(1), page)]})
    later = {("raw_store_pages", "11", 0, None)} | {r for r in expected if r[0] != "raw_store_pages"}
    assert {tuple(r) for r in stored_jobs.missing_lookups(spark, folder).collect()} == later
    assert Warehouse(spark, stored_tables_root(spark, folder)).newest_version(table_jobs.TABLES) == version


def test_score_agreement_follows_the_stored_games(spark, sf001, tmp_path):
    found = {(r.account_id, r.score): r for r in stored_jobs.score_agreement(spark, sf001, str(tmp_path)).collect()}
    catalog = {r.igdb_id: r for r in Warehouse(spark, str(tmp_path)).read("igdb_data").collect()}
    pairs: dict[tuple, list] = {}
    for r in Landing(spark, sf001, reuse_ingest=True).games_data.filter("personal_rating IS NOT NULL").collect():
        facts = catalog.get(r.igdb_id)
        for score, value in (("store", r.reviews_percent or None), ("community", facts and facts.rating),
                             ("critics", facts and facts.critics_rating)):
            if value is not None:
                pairs.setdefault((r.account_id, score), []).append((r.personal_rating, value))
    assert found.keys() == pairs.keys() and len(found) > 10
    for key, both in pairs.items():
        own, value = np.array(both).T
        assert found[key].n_games == len(both)
        assert found[key].mean_gap == pytest.approx(np.abs(10 * own - value).mean())
        if len(set(own)) > 1 and len(set(value)) > 1:
            assert found[key].correlation == pytest.approx(np.corrcoef(own, value)[0, 1], abs=2e-6)
        else:
            assert found[key].correlation is None
