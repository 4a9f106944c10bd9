"""The demand forecast: its accuracy on the last week, and that it knows nothing of that week."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelake.plans import demand
from ridelake.sources import feeds

KEY = ["cell_lat", "cell_lon", "hour_start"]


def test_forecast_beats_the_week_before(spark, sf001, tmp_path):
    rows = demand.pickup_demand_forecast_job(spark, sf001, str(tmp_path)).collect()
    cells = {(r.cell_lat, r.cell_lon) for r in rows}
    assert len(rows) == len({(r.cell_lat, r.cell_lon, r.hour_start) for r in rows}) == 168 * len(cells)

    def squared_error(column: str) -> float:
        return sum((r[column] - r.actual_rides) ** 2 for r in rows)

    assert squared_error("forecast_rides") <= 0.8**2 * squared_error("week_before_rides")
    actual = sum(r.actual_rides for r in rows)
    assert abs(sum(r.forecast_rides for r in rows) - actual) <= 0.3 * actual
    assert min(r.forecast_rides for r in rows) >= 0
    coming = spark.read.parquet(str(tmp_path / "pickup_demand"))
    first = coming.agg(F.min("hour_start")).first()[0]
    assert (first - max(r.hour_start for r in rows)).total_seconds() == 3600
    assert coming.count() >= len(rows)


def test_no_rides_give_no_forecast(spark, sf0001, tmp_path):
    nothing = feeds.ride_feed(spark, sf0001).limit(0)
    assert demand.pickup_demand_forecast(nothing, str(tmp_path / "next")).count() == 0
