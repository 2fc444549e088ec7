"""Repeated deliveries and corrections: exact repeats, flight versions, the latest version.

A flight is identified by day, carrier, flight number and origin.  Revision files
re-deliver flights with changed figures (and cosmetic differences: case, spaces,
zero padding, date format), so the flight key normalizes carrier and origin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import functions as fx
from tarmac.operators.kpis import kpi_summary
from tarmac.schema import FILE_COLUMNS, RECORD_COLUMNS
from tarmac.sources.flights import clean_flights, over_clean_flights

FLIGHT_KEY = ["flight_date", "airline", "flight_number", "origin"]
VERSION_COLUMNS = ["dest", "dep_delay", "arr_delay", "cancelled", "diverted", "source_file", "loaded_at"]
LATEST_COLUMNS = FLIGHT_KEY + VERSION_COLUMNS


def dedupe_flight_records(records: DataFrame) -> DataFrame:
    """Distinct delivered rows: repeats only when equal in all 23 columns (nulls equal).

    Partial aggregation collapses copies of a row on the map side, so a file loaded
    twice never concentrates its copies in one task.
    """
    return records.select(*RECORD_COLUMNS).distinct()


def keyed_flights(flights: DataFrame) -> DataFrame:
    """Cleaned rows with the normalized flight key; rows with a null or empty key part dropped."""
    airline = F.upper(F.trim("airline"))
    origin = F.upper(F.trim("origin"))
    return flights.withColumn("airline", airline).withColumn("origin", origin).where(
        F.col("flight_date").isNotNull()
        & F.col("flight_number").isNotNull()
        & F.col("airline").isNotNull()
        & (F.col("airline") != "")
        & F.col("origin").isNotNull()
        & (F.col("origin") != "")
    )


def latest_by_key(keyed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Keep, per flight key, the row with the greatest (``loaded_at``, ``source_file``).

    A max over a struct led by the version order picks the row in one aggregate; the
    remaining struct fields only settle rows tied on both, deterministically.  The
    choice is associative and idempotent, so it can merge batches in any grouping.
    """
    payload = [c for c in VERSION_COLUMNS if c not in ("loaded_at", "source_file")] + list(extra or [])
    best = F.max(F.struct("loaded_at", "source_file", *payload))
    return keyed.groupBy(*FLIGHT_KEY).agg(best.alias("v")).select(
        *FLIGHT_KEY, *[F.col(f"v.{c}").alias(c) for c in VERSION_COLUMNS + list(extra or [])]
    )


def _record_key() -> dict[str, Column]:
    return {
        "_day": fx.flight_date("FlightDate"),
        "_airline": F.upper(F.trim("Reporting_Airline")),
        "_number": fx.flight_number("Flight_Number_Reporting_Airline"),
        "_origin": F.upper(F.trim("Origin")),
    }


def has_flight_key() -> Column:
    """Whether a delivered row names its flight: false where a part of the key is null or empty."""
    day, airline, number, origin = _record_key().values()
    return day.isNotNull() & number.isNotNull() & F.coalesce((airline != "") & (origin != ""), F.lit(False))


def flight_key() -> Column:
    """The normalized key of the flight that a delivered row names; null where a part of it is null or empty."""
    return F.when(has_flight_key(), F.struct(*[part.alias(name) for name, part in zip(FLIGHT_KEY, _record_key().values())]))


def latest_records(records: DataFrame, *within: Column) -> DataFrame:
    """The latest delivered row of each flight, as delivered; rows without a full key are skipped.

    Later loads win, then greater file names, then greater cells column by column (nulls
    lowest), so the choice depends on the rows alone and can merge batches in any grouping.
    With ``within``, the latest row of each flight for every value of these columns.
    """
    key = _record_key()
    keyed = records.where(has_flight_key()).withColumns(key)
    best = F.max(F.struct("loaded_at", "source_file", *FILE_COLUMNS)).alias("best")
    return keyed.groupBy(*key, *within).agg(best).select(*[f"best.{c}" for c in RECORD_COLUMNS])


def current_flights(records: DataFrame, extra: bool = False) -> DataFrame:
    """Cleaned :func:`latest_records` with the normalized flight key."""
    return keyed_flights(clean_flights(latest_records(records), extra))


def latest_flight_version(records: DataFrame) -> DataFrame:
    """One row per flight: its latest delivery, so revision files replace earlier rows."""
    return current_flights(records).select(*LATEST_COLUMNS)


def kpi_summary_latest(records: DataFrame) -> DataFrame:
    """Headline figures over the latest version of each flight."""
    return kpi_summary(latest_flight_version(records))


def kpi_restatements(records: DataFrame) -> DataFrame:
    """Headline figures of each flight month as they stood at the start of each calendar month.

    A version counts from the first month start after its load until the next version of its flight
    counts.  Each version adds its figures there and takes its predecessor's away, so running sums
    over the few month pairs give all states without copying flights per state.
    """
    known_from = F.add_months(F.trunc(fx.utc_day("loaded_at"), "month"), 1)
    flights = keyed_flights(clean_flights(latest_records(records, known_from))).withColumn("as_of", known_from)
    figures = F.struct("dep_delay", "arr_delay", "cancelled", "diverted")
    before = F.lag(figures).over(Window.partitionBy(*FLIGHT_KEY).orderBy("as_of"))
    steps = flights.select("as_of", F.trunc("flight_date", "month").alias("month"), figures.alias("new"), before.alias("old"))

    def change(value) -> Column:
        return F.sum(value("new") - value("old"))

    changes = steps.groupBy("month", "as_of").agg(
        change(lambda v: F.col(v).isNotNull().cast("int")).alias("total_flights"),
        change(lambda v: F.coalesce(F.col(f"{v}.cancelled") == 1, F.lit(False)).cast("int")).alias("cancelled_flights"),
        change(lambda v: F.coalesce(f"{v}.arr_delay", F.lit(0))).alias("minutes"),
        change(lambda v: F.col(f"{v}.arr_delay").isNotNull().cast("int")).alias("arrivals"),
        F.count_if(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("restated"),
    )
    last = records.select(F.max(known_from)).scalar()
    states = changes.groupBy("month").agg(F.min("as_of").alias("first")).select(
        "month", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("as_of")
    )
    so_far = Window.partitionBy("month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return states.join(changes, ["month", "as_of"], "left").select(
        "as_of",
        "month",
        F.sum("total_flights").over(so_far).alias("total_flights"),
        F.sum("cancelled_flights").over(so_far).alias("cancelled_flights"),
        F.try_divide(F.sum("minutes").over(so_far), F.sum("arrivals").over(so_far)).alias("avg_arr_delay"),
        F.coalesce("restated", F.lit(0)).alias("restated"),
    )


def duplicate_flight_report(flights: DataFrame) -> DataFrame:
    """Flights delivered more than once: rows, distinct versions, files, first and last load."""
    keyed = keyed_flights(flights)
    version = F.struct("dep_delay", "arr_delay", "cancelled", "diverted")
    report = keyed.groupBy(*FLIGHT_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(version).alias("versions"),
        F.count_distinct("source_file").alias("files"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return report.where(F.col("rows") > 1).withColumn("conflicting", F.col("versions") > 1)


_KEYED_SQL = """
SELECT * FROM (
  SELECT flight_date, upper(trim(airline)) AS airline, flight_number, upper(trim(origin)) AS origin,
         dest, dep_delay, arr_delay, cancelled, diverted, source_file, loaded_at
  FROM flights)
WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL
  AND airline IS NOT NULL AND airline <> '' AND origin IS NOT NULL AND origin <> ''
"""

DEDUPE_FLIGHT_RECORDS_SQL = "SELECT DISTINCT * FROM flight_records"

# The cells of a row as delivered settle ties, nulls lowest.
LATEST_ROWS = f"""
SELECT * REPLACE (upper(trim(airline)) AS airline, upper(trim(origin)) AS origin) FROM flights
WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL AND trim(airline) <> '' AND trim(origin) <> ''
QUALIFY row_number() OVER (PARTITION BY flight_date, upper(trim(airline)), flight_number, upper(trim(origin))
  ORDER BY loaded_at DESC, source_file DESC, {", ".join(f"delivered.{c} DESC NULLS LAST" for c in FILE_COLUMNS)}) = 1
"""
_LATEST_BODY = f"SELECT {', '.join(LATEST_COLUMNS)} FROM ({LATEST_ROWS})"

LATEST_FLIGHT_VERSION_SQL = over_clean_flights(_LATEST_BODY)

KPI_SUMMARY_LATEST_SQL = over_clean_flights(f"""
SELECT count(*) AS total_flights, count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       avg(arr_delay) AS avg_arr_delay
FROM ({_LATEST_BODY})
""")

DUPLICATE_FLIGHT_REPORT_SQL = over_clean_flights(f"""
SELECT flight_date, airline, flight_number, origin, count(*) AS rows,
       count(DISTINCT (dep_delay, arr_delay, cancelled, diverted)) AS versions,
       count(DISTINCT source_file) AS files, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       count(DISTINCT (dep_delay, arr_delay, cancelled, diverted)) > 1 AS conflicting
FROM ({_KEYED_SQL})
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
""")

KPI_RESTATEMENTS_SQL = over_clean_flights("""
WITH loads AS (SELECT *, upper(trim(airline)) AS a, upper(trim(origin)) AS o FROM flights
               WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL AND trim(airline) <> '' AND trim(origin) <> ''),
states AS (SELECT CAST(unnest(generate_series(
             date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH, date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH,
             INTERVAL 1 MONTH)) AS DATE) AS as_of FROM flights),
known AS (SELECT as_of, loads.* FROM states JOIN loads ON epoch(loaded_at) < epoch(CAST(as_of AS TIMESTAMP))
          QUALIFY row_number() OVER (PARTITION BY as_of, flight_date, a, flight_number, o
            ORDER BY loaded_at DESC, source_file DESC, {cells}) = 1)
SELECT n.as_of, CAST(date_trunc('month', n.flight_date) AS DATE) AS month, count(*) AS total_flights,
       count(*) FILTER (WHERE n.cancelled = 1) AS cancelled_flights, avg(n.arr_delay) AS avg_arr_delay,
       count(*) FILTER (WHERE p.a IS NOT NULL AND (
         n.dep_delay IS DISTINCT FROM p.dep_delay OR n.arr_delay IS DISTINCT FROM p.arr_delay
         OR n.cancelled IS DISTINCT FROM p.cancelled OR n.diverted IS DISTINCT FROM p.diverted)) AS restated
FROM known n LEFT JOIN known p ON p.as_of = n.as_of - INTERVAL 1 MONTH AND p.flight_date = n.flight_date
  AND p.a = n.a AND p.flight_number = n.flight_number AND p.o = n.o
GROUP BY 1, 2
""".replace("{cells}", ", ".join(f"delivered.{c} DESC NULLS LAST" for c in FILE_COLUMNS)))
