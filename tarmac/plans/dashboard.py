"""The dashboard render: four panels from one scan of the flights.

The flights are reduced once to a per-route rollup carrying every sum and count the
panels need (a table bounded by airport pairs).  The rollup is checkpointed, so all
four panels read the same snapshot, and each panel is then a tiny job over it:
headline figures, the worst routes, delay causes and departures per airport.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.causes import CAUSE_LABELS
from tarmac.operators.routes import route_order
from tarmac.operators.traffic import LOOKUP_BROADCAST_ROWS
from tarmac.schema import CAUSES
from tarmac.session import broadcast_if_small, materialize


@dataclass(frozen=True)
class Dashboard:
    kpis: DataFrame
    top_routes: DataFrame
    causes: DataFrame
    traffic: DataFrame


def route_rollup(flights: DataFrame) -> DataFrame:
    """Per directed route: rows, cancellations, and sum and count of arrival delay and causes."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("cancelled") == 1, 1)).alias("cancelled_n"),
        F.sum("arr_delay").alias("arr_sum"),
        F.count("arr_delay").alias("arr_n"),
    ]
    for label, col in CAUSES:
        aggs += [F.sum(col).alias(f"{label}_sum"), F.count(col).alias(f"{label}_n")]
    return flights.groupBy("origin", "dest").agg(*aggs)


def _mean(total, count):
    return F.when(count > 0, total / count)


def render_dashboard(
    flights: DataFrame, airports: DataFrame | None, min_flights: int = 100, k: int = 10
) -> Dashboard:
    """All four panels over one snapshot; with no lookup the traffic panel is empty."""
    rollup = materialize(route_rollup(flights))
    kpis = rollup.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_flights"),
        F.coalesce(F.sum("cancelled_n"), F.lit(0)).cast("bigint").alias("cancelled_flights"),
        _mean(F.sum("arr_sum"), F.sum("arr_n")).alias("avg_arr_delay"),
    )
    top_routes = (
        rollup.select(
            "origin", "dest", _mean(F.col("arr_sum"), F.col("arr_n")).alias("avg_arr_delay"), F.col("n").alias("num_flights")
        )
        .where(F.col("num_flights") > min_flights)
        .orderBy(*route_order())
        .limit(k)
    )
    causes = rollup.agg(
        *[_mean(F.sum(f"{label}_sum"), F.sum(f"{label}_n")).alias(label) for label in CAUSE_LABELS]
    ).unpivot([], CAUSE_LABELS, "cause", "avg_minutes")
    departures = rollup.groupBy("origin").agg(F.sum("n").cast("bigint").alias("departures"))
    if airports is None:
        traffic = departures.select(
            "origin",
            "departures",
            F.lit(None).cast("double").alias("latitude"),
            F.lit(None).cast("double").alias("longitude"),
            F.col("departures").alias("radius"),
        ).where(F.lit(False))
    else:
        lookup = broadcast_if_small(airports, LOOKUP_BROADCAST_ROWS)
        traffic = departures.join(lookup, departures["origin"] == lookup["iata_code"]).select(
            "origin", "departures", "latitude", "longitude", F.col("departures").alias("radius")
        )
    return Dashboard(kpis=kpis, top_routes=top_routes, causes=causes, traffic=traffic)


def deliver_dashboard(board: Dashboard, folder: str) -> Dashboard:
    """Write each panel to its own new table under ``folder`` and return the panels as written."""
    written = {}
    for panel in fields(board):
        rows, path = getattr(board, panel.name), f"{folder.rstrip('/')}/{panel.name}"
        rows.write.parquet(path)
        written[panel.name] = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return Dashboard(**written)
