"""Streaming and incremental jobs equal their batch counterparts, however the landing is cut.

The landed tables are split, in landing order, into several files; the jobs
first see only some of them (one file per micro-batch), stop, and then
resume once the rest has landed.
"""

from __future__ import annotations

import os
import time

import duckdb
import pytest

from questlog.operators import responses
from questlog.plans import landing_jobs
from questlog.plans.context import Landing
from questlog.sources.landed import SOURCES
from questlog.streaming import jobs
from tests.compare import diff, spark_rows

N_PARTS = 4


def land_parts(source_dir: str, target_dir: str, parts: range, days_old: int = 0) -> None:
    """Copy the given landing-order slices of every raw table into ``target_dir``/<name>.parquet/."""
    con = duckdb.connect()
    for name in SOURCES:
        folder = os.path.join(target_dir, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        n = con.sql(f"SELECT count(*) FROM read_parquet('{source_dir}/{name}.parquet')").fetchall()[0][0]
        size = -(-n // N_PARTS)
        for i in parts:
            con.execute(f"""COPY (SELECT * EXCLUDE (rn) FROM (
                SELECT *, row_number() OVER () AS rn FROM read_parquet('{source_dir}/{name}.parquet'))
                WHERE rn > {i * size} AND rn <= {(i + 1) * size})
                TO '{folder}/part-{i}.parquet' (FORMAT parquet)""")
            written = time.time() - days_old * 86_400
            os.utime(f"{folder}/part-{i}.parquet", (written, written))
        time.sleep(0.05)
    for name in ("websites", "ratings"):
        con.execute(f"COPY (SELECT * FROM read_parquet('{source_dir}/{name}.parquet')) "
                    f"TO '{target_dir}/{name}.parquet' (FORMAT parquet)")


def batch_result(spark, name: str, folder: str):
    land = Landing(spark, folder)
    return {
        "stream_owned_games": lambda: land.owned_games,
        "stream_achievement_progress": lambda: land.achievement_progress,
        "hourly_landing_outcomes": lambda: landing_jobs.hourly_outcome_counts(spark, folder),
        "stream_rejected_responses": lambda: responses.rejected_responses(land.envelopes),
        "incremental_catalog_upsert": lambda: land.catalog_games,
        "incremental_library_upsert": lambda: land.steam_library,
    }[name]()


@pytest.mark.parametrize("name", ["stream_owned_games", "stream_achievement_progress", "hourly_landing_outcomes",
                                  "stream_rejected_responses", "incremental_catalog_upsert",
                                  "incremental_library_upsert"])
def test_stream_equals_batch_after_stop_and_resume(spark, sf001, tmp_path, name):
    landing = str(tmp_path / "landing")
    settings = jobs.StreamSettings(str(tmp_path / "state"), max_files_per_batch=1)
    job = getattr(jobs, name)
    land_parts(sf001, landing, range(0, 2))
    job(spark, landing, settings)
    land_parts(sf001, landing, range(2, N_PARTS), days_old=40)  # files dated long before those already seen
    _, actual = spark_rows(job(spark, landing, settings))
    _, expected = spark_rows(batch_result(spark, name, sf001))
    assert diff(expected, actual) == ""
    _, again = spark_rows(job(spark, landing, settings))
    assert diff(expected, again) == ""
