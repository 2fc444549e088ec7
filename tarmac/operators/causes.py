"""Delay causes: the five minute columns carriers attribute to a late arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schema import CAUSES
from tarmac.sources.flights import over_clean_flights

CAUSE_LABELS = [label for label, _ in CAUSES]


def _cause_rows(wide: DataFrame, ids: list[str], value: str) -> DataFrame:
    # One row per cause, in display order; unpivot keeps all-null causes.
    return wide.unpivot(ids, CAUSE_LABELS, "cause", value)


def delay_causes(flights: DataFrame) -> DataFrame:
    """Mean of each cause's non-null minutes over all rows: five rows, fixed order."""
    wide = flights.agg(*[F.avg(c).alias(label) for label, c in CAUSES])
    return _cause_rows(wide, [], "avg_minutes")


def delay_causes_by_airline(flights: DataFrame) -> DataFrame:
    wide = flights.groupBy("airline").agg(*[F.avg(c).alias(label) for label, c in CAUSES])
    return _cause_rows(wide, ["airline"], "avg_minutes")


def delay_causes_by_month(flights: DataFrame) -> DataFrame:
    wide = flights.groupBy(F.month("flight_date").alias("month")).agg(
        *[F.avg(c).alias(label) for label, c in CAUSES]
    )
    return _cause_rows(wide, ["month"], "avg_minutes")


def airline_delay_causes_trend(flights: DataFrame) -> DataFrame:
    """Least-squares slope of each carrier's monthly mean minutes per cause, over two months or more."""
    monthly = flights.where("flight_date IS NOT NULL").groupBy("airline", F.month("flight_date").alias("month"))
    means = _cause_rows(monthly.agg(*[F.avg(c).alias(label) for label, c in CAUSES]), ["airline", "month"], "minutes")
    trend = means.where("minutes IS NOT NULL").groupBy("airline", "cause").agg(
        F.count("*").cast("int").alias("months"), F.regr_slope("minutes", F.col("month").cast("double")).alias("slope")
    )
    return trend.where("months >= 2")


def delay_cause_share(flights: DataFrame) -> DataFrame:
    """Total attributed minutes per cause and its share of all five (null when none)."""
    wide = flights.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(label) for label, c in CAUSES])
    wide = wide.withColumn("_all", sum((F.col(label) for label in CAUSE_LABELS), F.lit(0)))
    return _cause_rows(wide, ["_all"], "total_minutes").select(
        "cause",
        "total_minutes",
        F.when(F.col("_all") != 0, F.col("total_minutes") / F.col("_all")).alias("share"),
    )


def _union_causes(select_list: str, group: str = "") -> str:
    parts = [
        f"SELECT {select_list.format(label=label, col=col)}, {i} AS _ord FROM flights {group}"
        for i, (label, col) in enumerate(CAUSES)
    ]
    return "\nUNION ALL ".join(parts)


DELAY_CAUSES_SQL = over_clean_flights(
    "SELECT cause, avg_minutes FROM ("
    + _union_causes("'{label}' AS cause, avg({col}) AS avg_minutes")
    + ") ORDER BY _ord"
)

DELAY_CAUSES_BY_AIRLINE_SQL = over_clean_flights(
    "SELECT airline, cause, avg_minutes FROM ("
    + _union_causes("airline, '{label}' AS cause, avg({col}) AS avg_minutes", "GROUP BY airline")
    + ")"
)

DELAY_CAUSES_BY_MONTH_SQL = over_clean_flights(
    "SELECT month, cause, avg_minutes FROM ("
    + _union_causes(
        "CAST(month(flight_date) AS INTEGER) AS month, '{label}' AS cause, avg({col}) AS avg_minutes",
        "GROUP BY 1",
    )
    + ")"
)

DELAY_CAUSE_SHARE_SQL = over_clean_flights(
    "SELECT cause, total_minutes, CASE WHEN sum(total_minutes) OVER () <> 0 "
    "THEN total_minutes / sum(total_minutes) OVER () END AS share FROM ("
    + _union_causes("'{label}' AS cause, CAST(coalesce(sum({col}), 0) AS BIGINT) AS total_minutes")
    + ") ORDER BY _ord"
)

AIRLINE_DELAY_CAUSES_TREND_SQL = over_clean_flights(
    "SELECT airline, cause, CAST(count(*) AS INTEGER) AS months, regr_slope(minutes, month) AS slope FROM ("
    + " UNION ALL ".join(
        f"SELECT airline, '{label}' AS cause, month(flight_date) AS month, avg({col}) AS minutes "
        "FROM flights WHERE flight_date IS NOT NULL GROUP BY ALL"
        for label, col in CAUSES
    )
    + ") WHERE minutes IS NOT NULL GROUP BY airline, cause HAVING count(*) >= 2"
)
