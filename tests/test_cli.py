"""The command-line runner."""

from __future__ import annotations

import pytest

from ridelake import cli
from ridelake.plans.dimensions import driver_dimension
from ridelake.schemas import RIDE_FEED_COLUMNS
from ridelake.sources import csv_sink_append, csv_sink_overwrite, feeds


def test_jobs_are_discovered():
    jobs = cli.available_jobs()
    assert "driver_performance" in jobs and "quality_gate_verdict" in jobs
    assert len(jobs) >= 60


def test_run_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "dp")
    cli.run("driver_performance", sf0001, out, spark)
    assert spark.read.parquet(out).count() == driver_dimension(spark, sf0001).count()


def test_parameters_reach_the_job(spark, sf0001, tmp_path):
    zone = str(tmp_path / "zone")
    runs = []
    for seed in (1, 2, 1):
        out = str(tmp_path / f"drivers-{len(runs)}")
        cli.run("generate_drivers", sf0001, out, spark, zone_dir=zone, seed=seed)
        runs.append(sorted(map(str, spark.read.parquet(out).collect())))
    assert runs[0] == runs[2] != runs[1]
    with pytest.raises(SystemExit, match="takes no seed"):
        cli.run("driver_performance", sf0001, zone, spark, seed=1)


def test_list_describes_jobs(capsys):
    cli.main(["--list"])
    out = capsys.readouterr().out
    line = next(x for x in out.splitlines() if x.startswith("driver_performance "))
    assert "driver" in line.lower() and len(line.split()) > 2


def test_streams_run_from_the_command_line(spark, sf0001, tmp_path):
    land, out, progress = (str(tmp_path / x) for x in ("land", "out", "progress"))
    rides = feeds.ride_feed(spark, sf0001).select(*RIDE_FEED_COLUMNS).limit(20)
    csv_sink_append(rides, land)
    for _ in range(2):
        cli.run_stream("ride_ingest", land, out, progress, spark)
    assert spark.read.parquet(out).count() == 20


def test_trips_may_come_as_csv(spark, sf0001, tmp_path):
    trips = feeds.trip_train(spark, sf0001)
    csv_sink_overwrite(trips, str(tmp_path / "trip_train.csv"))
    again = feeds.trip_train(spark, str(tmp_path))
    assert again.schema == trips.schema
    assert again.exceptAll(trips).isEmpty() and again.count() == trips.count()
