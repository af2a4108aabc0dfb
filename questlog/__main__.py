"""Run one job from the command line.

    python -m questlog refresh_warehouse /data/landed --checkpoint-dir /shared/ckpt
    python -m questlog game_owner_counts /data/landed --output /data/reports/owners

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to that folder (which must not exist yet).
"""

from __future__ import annotations

import argparse

from questlog.plans import identity_jobs, landing_jobs, recommender_jobs, report_jobs, table_jobs
from questlog.session import build_session
from questlog.streaming import jobs as streaming_jobs

MODULES = [landing_jobs, table_jobs, identity_jobs, recommender_jobs, report_jobs, streaming_jobs]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m questlog", description="Run one questlog job.")
    parser.add_argument("job", help="job name, e.g. refresh_warehouse or recommend_unrated_games")
    parser.add_argument("tables_dir", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--checkpoint-dir", help="shared folder for job state, if the cluster sets none")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit when submitted to a cluster")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args()

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"questlog-{args.job}", conf)
    result = find_job(args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
