"""Command line: run the daily refresh or any named job.

    python -m cumulus refresh --inputs DIR --out DIR [--text] [--update] [--run-ts "2021-06-25 06:30:00"]
    python -m cumulus job NAME --inputs DIR [--write DIR] [--show N]
    python -m cumulus list

``refresh`` validates the inputs, publishes dimension, fact and snapshot as
a new version below ``--out`` and prints the manifest; it exits with status
2 and the name of the failed check when validation fails, leaving earlier
versions untouched.  With ``--text`` the inputs are CSV and TSV files; with
``--update`` the published fact is updated instead of rebuilt.  ``job`` runs one job from :mod:`cumulus.plans.queries`
and shows its first rows or writes all of them as parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from cumulus.operators.quality import ValidationError
from cumulus.plans import queries
from cumulus.plans.build import DashboardBuild
from cumulus.plans.incremental import update_published
from cumulus.session import local_session
from cumulus.sources.tables import RefreshInputs
from cumulus.sources.text import text_inputs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(queries).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == queries.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cumulus")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="validate and publish dimension, fact and snapshot")
    refresh.add_argument("--inputs", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--text", action="store_true", help="read CSV and TSV inputs instead of parquet")
    refresh.add_argument("--update", action="store_true", help="update the fact published in --out")
    refresh.add_argument("--run-ts", help="time of the run, 'YYYY-MM-DD HH:MM:SS' (default: now)")
    refresh.add_argument("--cores", type=int, default=8, help="local cores when no master is set")
    job = sub.add_parser("job", help="run one named job")
    job.add_argument("name", choices=job_names())
    job.add_argument("--inputs", required=True)
    job.add_argument("--write", help="write the result as parquet to this folder")
    job.add_argument("--show", type=int, default=20)
    job.add_argument("--cores", type=int, default=8)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    started_here = SparkSession.getActiveSession() is None
    spark = local_session(cores=args.cores)
    try:
        if args.command == "refresh":
            run_ts = (dt.datetime.strptime(args.run_ts, "%Y-%m-%d %H:%M:%S") if args.run_ts
                      else dt.datetime.now().replace(microsecond=0))
            read = text_inputs if args.text else RefreshInputs.from_folder
            publish = update_published if args.update else queries.publish_refresh
            publish(spark, DashboardBuild(read(spark, args.inputs)), args.out, run_ts).show(truncate=False)
            return 0
        result = getattr(queries, args.name)(spark, args.inputs)
        if args.write:
            result.write.mode("overwrite").parquet(args.write)
        else:
            result.show(args.show, truncate=False)
        return 0
    except ValidationError as err:
        print(f"refresh refused: {err}", file=sys.stderr)
        return 2
    finally:
        if started_here:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
