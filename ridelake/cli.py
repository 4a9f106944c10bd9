"""Run a batch job from the command line and write its result as Parquet.

    spark-submit --py-files ridelake.zip ridelake/cli.py driver_performance /data/in /data/out
    python -m ridelake --list
    python -m ridelake landed_warehouse_build /data/in /data/out --zone-dir /zones --database rides
    python -m ridelake ride_ingest /landing/ride_data /raw/ride_data --checkpoint /chk/ingest

Every ``*_job(spark, base_dir)`` function of ``ridelake.plans`` is a job, named without the
suffix. ``STREAMS`` take a landing folder instead of tables, handle the files that are new since
their last run, and need a checkpoint folder. The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings (master, ``spark.checkpoint.dir``, resources) apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import ridelake.plans
from ridelake.streaming import dedup, idle, ingest, merge, totals, watermark

STREAMS = {
    "ride_ingest": ingest.ingest_landed_files,
    "ride_first_arrivals": dedup.run_ride_dedup,
    "ride_merge": merge.run_incremental_merge,
    "ride_hourly_counts": watermark.run_hourly_counts,
    "ride_driver_totals": totals.run_driver_totals,
    "ride_idle_drivers": idle.run_idle_spells,
    "ride_file_quality": totals.run_file_quality,
}


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function, for every ``*_job`` function in the plans modules."""
    jobs = {}
    for info in pkgutil.iter_modules(ridelake.plans.__path__):
        module = importlib.import_module(f"ridelake.plans.{info.name}")
        for name in dir(module):
            fn = getattr(module, name)
            if name.endswith("_job") and callable(fn) and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return dict(sorted(jobs.items()))


def describe(job_fn: Callable) -> str:
    """First docstring line of a job, or of the DataFrame function it wraps."""
    module = importlib.import_module(job_fn.__module__)
    base = getattr(module, job_fn.__name__.removesuffix("_job"), None)
    for fn in (job_fn, base):
        if fn is None:
            continue
        doc = (fn.__doc__ or "").strip()
        if doc:
            return doc.splitlines()[0]
    return ""


def run(
    job: str, base_dir: str, out_dir: str, spark: SparkSession | None = None, **parameters
) -> None:
    """Run ``job`` over the tables in ``base_dir`` and replace ``out_dir`` with its result.

    ``parameters`` go to the job; those that it does not take are an error.
    """
    jobs = available_jobs()
    if job not in jobs:
        raise SystemExit(f"unknown job {job!r}; --list shows the jobs")
    unknown = parameters.keys() - inspect.signature(jobs[job]).parameters.keys()
    if unknown:
        raise SystemExit(f"{job} takes no {', '.join(sorted(unknown))}")
    session = spark or SparkSession.builder.appName(f"ridelake-{job}").getOrCreate()
    jobs[job](session, base_dir, **parameters).write.mode("overwrite").parquet(out_dir)


def run_stream(
    stream: str, landing_dir: str, out_dir: str, checkpoint: str, spark: SparkSession | None = None
) -> None:
    """Bring ``out_dir`` up to date with the files in ``landing_dir``."""
    session = spark or SparkSession.builder.appName(f"ridelake-{stream}").getOrCreate()
    STREAMS[stream](session, landing_dir, out_dir, checkpoint)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridelake", description=__doc__.splitlines()[0])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet inputs, or landed files")
    parser.add_argument("out_dir", nargs="?", help="folder to replace with the result")
    parser.add_argument("--checkpoint", help="progress folder of a stream")
    parser.add_argument("--zone-dir", help="folder for a publishing job's zones and warehouse files")
    parser.add_argument("--database", help="warehouse database that a publishing job replaces")
    parser.add_argument("--seed", type=int, help="seed of a job that draws at random")
    args = parser.parse_args(argv)
    if args.list:
        jobs = available_jobs()
        width = max(len(name) for name in jobs)
        print("\n".join(f"{name:<{width}}  {describe(fn)}" for name, fn in jobs.items()))
        print("streams: " + ", ".join(STREAMS))
        return
    if not (args.job and args.base_dir and args.out_dir):
        parser.error("job, base_dir and out_dir are required")
    if args.job in STREAMS:
        if not args.checkpoint:
            parser.error("a stream needs --checkpoint")
        run_stream(args.job, args.base_dir, args.out_dir, args.checkpoint)
        return
    given = {name: getattr(args, name) for name in ("zone_dir", "database", "seed")}
    parameters = {name: value for name, value in given.items() if value is not None}
    run(args.job, args.base_dir, args.out_dir, **parameters)


if __name__ == "__main__":
    main()
