"""Scalar and aggregate column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fares are summed as decimals so that totals are exact to the cent whatever the order of
# addition; 20 digits hold any single fare and the sum widens to 30.
FARE_DECIMAL = "decimal(20,2)"

# Mean radius of the Earth in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0

# Side of a pickup/dropoff grid cell in degrees.
GRID_DEGREES = 0.01


def strip_prefix(col: Column | str, width: int) -> Column:
    """Drop the first ``width`` characters, whatever they are. NULL stays NULL."""
    return F.substr(F.col(col) if isinstance(col, str) else col, F.lit(width + 1))


def clean_key(col: Column | str, width: int) -> Column:
    """Strip a key's text prefix, trim blanks and read the rest as an int.

    Empty, non-numeric or out-of-range text gives NULL (``try_cast``), so one bad key never
    fails a job; the quality gate counts the NULLs instead.
    """
    return F.trim(strip_prefix(col, width)).try_cast("int")


def derive_fare(duration: Column | str, rate: str = "0.1") -> Column:
    """Duration times ``rate`` as a double (663 gives 66.3 at 0.1; NULL stays NULL).

    The product is taken in decimal arithmetic and converted once, so 663 x 0.1 is the double
    nearest to 66.3; a double multiply would give 66.30000000000001 for many durations.
    """
    d = F.col(duration) if isinstance(duration, str) else duration
    if rate == "0.1":
        return d.cast("double") / F.lit(10.0)
    return (d.cast("decimal(20,0)") * F.lit(rate).cast("decimal(20,10)")).cast("double")


def cents(fare: Column | str) -> Column:
    """A fare rounded to the cent as a decimal; NaN and infinities become NULL."""
    f = F.col(fare) if isinstance(fare, str) else fare
    return f.try_cast(FARE_DECIMAL)


def fare_total(fare: Column | str = "fare") -> Column:
    """Sum of fares skipping NULL, exact to the cent, given as double; 0 when there is none."""
    return F.coalesce(F.sum(cents(fare)), F.lit(0).cast(FARE_DECIMAL)).cast("double")


def iso_weekday(ts: Column | str) -> Column:
    """1 = Monday .. 7 = Sunday, read from the timestamp as written."""
    return (F.weekday(F.col(ts) if isinstance(ts, str) else ts) + 1).cast("int")


def pickup_month(ts: Column | str) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` of zoneless timestamps, as bigint.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval computed without any time
    zone; ``timestampdiff`` would instead pass through the session zone and shift across
    daylight-saving gaps.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (e - s).cast("interval second").cast("bigint")


def epoch_micros_ntz(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zoneless timestamp, independent of zones.

    A numeric order key for range frames ("strictly earlier"), exact to the microsecond.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (t - epoch).cast("interval second").cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km; NULL if any input is NULL."""
    p1, p2 = F.radians(F.col(lat1)), F.radians(F.col(lat2))
    dphi = F.radians(F.col(lat2) - F.col(lat1))
    dlmb = F.radians(F.col(lon2) - F.col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # ``least`` skips NULL, so a missing coordinate must be told apart first.
    return F.when(a.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a))))


def grid_cell(lat: str, lon: str) -> tuple[Column, Column]:
    """The 0.01-degree cell (floor(lat / 0.01), floor(lon / 0.01)) of a point as ints.

    A point with a NULL coordinate, or exactly at (0, 0), has no cell (both parts NULL).
    """
    has_cell = (
        F.col(lat).isNotNull()
        & F.col(lon).isNotNull()
        & ~((F.col(lat) == 0) & (F.col(lon) == 0))
    )
    cell_lat = F.when(has_cell, F.floor(F.col(lat) / GRID_DEGREES).try_cast("int"))
    cell_lon = F.when(has_cell, F.floor(F.col(lon) / GRID_DEGREES).try_cast("int"))
    return cell_lat, cell_lon


# Customer age bands used by the demographic reports: (label, lowest age, highest age).
AGE_BANDS = [
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65-80", 65, 80),
]


def age_band(age: Column | str) -> Column:
    """The age band of an age; 'invalid' for NULL or outside 18..80."""
    a = F.col(age) if isinstance(age, str) else age
    expr = F.lit("invalid")
    for label, lo, hi in reversed(AGE_BANDS):
        expr = F.when(a.between(lo, hi), F.lit(label)).otherwise(expr)
    return expr


def normalized_gender(gender: Column | str) -> Column:
    """'Male' for male/m, 'Female' for female/f (trimmed, any case), else 'Unknown'."""
    g = F.lower(F.trim(F.col(gender) if isinstance(gender, str) else gender))
    return (
        F.when(g.isin("male", "m"), F.lit("Male"))
        .when(g.isin("female", "f"), F.lit("Female"))
        .otherwise(F.lit("Unknown"))
    )


def nulls_last_order(columns: list[str]) -> list[Column]:
    """Ascending order over columns left to right, NULLs last: the 'smallest row' order."""
    return [F.col(c).asc_nulls_last() for c in columns]
