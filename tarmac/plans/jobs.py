"""Named jobs over a data folder.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the
``flight_records``, ``airport_points`` and ``flight_searches`` tables as Parquet,
and returns a lazy DataFrame; the caller decides when to collect or write it.
Parameters keep the dashboard's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import approx, causes, connections, gate_times, journeys, models, kpis, network, quality, rotations, routes, search, suggestions, timeseries, traffic, versions
from tarmac.plans.dashboard import deliver_dashboard, render_dashboard
from tarmac.session import new_folder, stage
from tarmac.sources.airports import load_airports
from tarmac.sources.flights import clean_flights, load_flights, read_block_times, read_flight_records
from tarmac.sources.searches import load_searches


# ------------------------------------------------------------------ sources
def clean_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row typed and cleaned."""
    return load_flights(spark, data_dir)


def airport_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coordinates lookup as a typed table (an absent lookup is an error)."""
    return load_airports(spark, data_dir)


# ------------------------------------------------------------------ headline figures
def kpi_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_summary(load_flights(spark, data_dir))


def kpi_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_day(load_flights(spark, data_dir))


def kpi_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_month(load_flights(spark, data_dir))


def kpi_by_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_airline(load_flights(spark, data_dir))


def on_time_rate_by_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.on_time_rate_by_airline(load_flights(spark, data_dir))


def kpi_cube_airline_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_cube_airline_month(load_flights(spark, data_dir))


def kpi_display_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_display_text(load_flights(spark, data_dir))


def delay_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.delay_histogram(load_flights(spark, data_dir))


def hourly_delay_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.hourly_delay_profile(load_flights(spark, data_dir, extra=True))


def median_delay_by_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.median_delay_by_airline(load_flights(spark, data_dir))


# ------------------------------------------------------------------ routes
def route_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_stats(load_flights(spark, data_dir))


def top_delayed_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_delayed_routes(load_flights(spark, data_dir))


def busy_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.busy_routes(load_flights(spark, data_dir))


def rank_routes_within_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.rank_routes_within_origin(load_flights(spark, data_dir))


def top_routes_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_routes_per_month(load_flights(spark, data_dir))


def top_routes_display_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_routes_display(load_flights(spark, data_dir))


def cancellation_rate_by_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.cancellation_rate_by_route(load_flights(spark, data_dir))


def diverted_by_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.diverted_by_route(load_flights(spark, data_dir))


def airline_route_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.airline_route_share(load_flights(spark, data_dir))


def worst_flight_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.worst_flight_numbers(load_flights(spark, data_dir))


def route_delay_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_delay_trend(load_flights(spark, data_dir))


# ------------------------------------------------------------------ delay causes
def delay_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.delay_causes(load_flights(spark, data_dir))


def delay_causes_by_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.delay_causes_by_airline(load_flights(spark, data_dir))


def delay_causes_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.delay_causes_by_month(load_flights(spark, data_dir))


def delay_cause_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.delay_cause_share(load_flights(spark, data_dir))


# ------------------------------------------------------------------ airports and map
def departures_by_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.departures_by_origin(load_flights(spark, data_dir))


def airport_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic panel; with no lookup in the folder the panel is empty."""
    return traffic.airport_traffic(load_flights(spark, data_dir), load_airports(spark, data_dir, missing_ok=True))


def airport_map_markers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_map_markers(
        load_flights(spark, data_dir), load_airports(spark, data_dir, missing_ok=True)
    )


def airport_traffic_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_traffic_by_month(
        load_flights(spark, data_dir), load_airports(spark, data_dir, missing_ok=True)
    )


def airports_without_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airports_without_coordinates(load_flights(spark, data_dir), load_airports(spark, data_dir))


def lookup_airports_without_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.lookup_airports_without_flights(load_airports(spark, data_dir), load_flights(spark, data_dir))


def route_distance_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.route_distance_check(load_flights(spark, data_dir), load_airports(spark, data_dir))


# ------------------------------------------------------------------ search
def _searched_flights(spark: SparkSession, data_dir: str, criteria: search.SearchCriteria) -> DataFrame:
    # Prefilter the delivered text so the day and codes reach the Parquet scan.
    return clean_flights(read_flight_records(spark, data_dir).where(criteria.record_prefilter()))


def search_flights_job(
    spark: SparkSession, data_dir: str, criteria: search.SearchCriteria = search.SearchCriteria()
) -> DataFrame:
    """The first 100 flights that match the form's criteria; without any, of all flights."""
    return search.search_flights(_searched_flights(spark, data_dir, criteria), criteria)


def search_hit_count_job(
    spark: SparkSession, data_dir: str, criteria: search.SearchCriteria = search.SearchCriteria()
) -> DataFrame:
    """How many flights match the form's criteria; without any, all flights do."""
    return search.search_hit_count(_searched_flights(spark, data_dir, criteria), criteria)


def normalize_search_criteria_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.normalize_search_criteria(load_searches(spark, data_dir))


def batch_search_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.batch_search_hits(load_searches(spark, data_dir), load_flights(spark, data_dir))


def batch_search_previews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.batch_search_previews(load_searches(spark, data_dir), load_flights(spark, data_dir))


def search_demand_by_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_demand_by_origin(
        load_searches(spark, data_dir), load_flights(spark, data_dir), load_airports(spark, data_dir)
    )


def search_volume_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_volume_by_day(load_searches(spark, data_dir), load_flights(spark, data_dir))


# ------------------------------------------------------------------ airports and days
def departure_delay_by_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.departure_delay_by_origin(load_flights(spark, data_dir))


def arrivals_by_dest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.arrivals_by_dest(load_flights(spark, data_dir))


def cancellation_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.cancellation_codes(load_flights(spark, data_dir, extra=True))


def rolling_7day_delay_by_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_7day_delay_by_origin(load_flights(spark, data_dir))


def delay_anomaly_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.delay_anomaly_days(load_flights(spark, data_dir))


def worst_day_per_airport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.worst_day_per_airport(load_flights(spark, data_dir))


# ------------------------------------------------------------------ deliveries and versions
def dedupe_flight_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.dedupe_flight_records(read_flight_records(spark, data_dir))


def latest_flight_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.latest_flight_version(read_flight_records(spark, data_dir))


def kpi_summary_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.kpi_summary_latest(read_flight_records(spark, data_dir))


def duplicate_flight_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.duplicate_flight_report(load_flights(spark, data_dir))


def file_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_quality_report(read_flight_records(spark, data_dir))


def quarantine_bad_records_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned and the quarantined rows to ``output``, by default a new shared folder that goes with the session."""
    return quality.write_quarantine(read_flight_records(spark, data_dir), output or new_folder(spark, "quarantine"))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(read_flight_records(spark, data_dir))


def delivery_lag_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_lag_report(load_flights(spark, data_dir))


def cancelled_flight_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cancelled_flight_list(load_flights(spark, data_dir, extra=True))


def kpi_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.kpi_restatements(read_flight_records(spark, data_dir))


def diverted_flight_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.diverted_flight_list(load_flights(spark, data_dir))


def airline_delay_causes_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.airline_delay_causes_trend(load_flights(spark, data_dir))


# ------------------------------------------------------------------ gate and runway times
def route_schedule_padding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_times.route_schedule_padding(read_block_times(spark, data_dir))


def taxi_out_queue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_times.taxi_out_queue(read_block_times(spark, data_dir))


def reconcile_flight_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = versions.current_flights(read_flight_records(spark, data_dir))
    return gate_times.reconcile_flight_sources(flights, read_block_times(spark, data_dir))


# ------------------------------------------------------------------ connections
def missed_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's broken connections; the current flights are worked out once for both counts."""
    flights = versions.current_flights(read_flight_records(spark, data_dir), extra=True)
    return connections.missed_connections(stage(flights, "current-flights"))


def search_journey_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = versions.current_flights(read_flight_records(spark, data_dir), extra=True)
    return connections.search_journey_options(load_searches(spark, data_dir), stage(flights, "current-flights"))


def earliest_arrival_from_airport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.earliest_arrival_from_airport(versions.current_flights(read_flight_records(spark, data_dir), extra=True))


def suggest_airport_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    searches, airports = load_searches(spark, data_dir), load_airports(spark, data_dir)
    return suggestions.suggest_airport_codes(searches, load_flights(spark, data_dir), airports)


# ------------------------------------------------------------------ aircraft rotations
def tail_daily_delay_propagation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = versions.current_flights(read_flight_records(spark, data_dir), extra=True)
    return rotations.tail_daily_delay_propagation(flights)


def tail_rotations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotations.tail_rotations(load_flights(spark, data_dir, extra=True))


def late_aircraft_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotations.late_aircraft_chain(load_flights(spark, data_dir, extra=True))


def aircraft_utilization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotations.aircraft_utilization(load_flights(spark, data_dir, extra=True))


def connecting_itineraries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotations.connecting_itineraries(load_flights(spark, data_dir, extra=True))


# ------------------------------------------------------------------ route network
def route_network_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.route_network_pagerank(load_flights(spark, data_dir))


def route_network_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.route_network_components(load_flights(spark, data_dir))


def min_legs_from_airport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach from the busiest origin."""
    return network.min_legs_from_airport(load_flights(spark, data_dir))


# ------------------------------------------------------------------ dashboard
def dashboard_render_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write all four panels, from one snapshot of the flights, to ``output`` and return the headline row.

    The panels are Parquet tables named like the fields of :class:`~tarmac.plans.dashboard.Dashboard`.  Without
    an ``output`` they go to a folder that lasts as long as the session.
    """
    board = render_dashboard(load_flights(spark, data_dir), load_airports(spark, data_dir, missing_ok=True))
    return deliver_dashboard(board, output or new_folder(spark, "dashboard")).kpis


# ------------------------------------------------------------------ approximate aggregates
def approx_delay_quantiles_by_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_delay_quantiles_by_route(load_flights(spark, data_dir))


def approx_median_delay_by_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_delay_by_origin(load_flights(spark, data_dir))


def approx_distinct_flights_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_flights_by_day(load_flights(spark, data_dir))


def approx_distinct_tails_by_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_tails_by_airline(read_flight_records(spark, data_dir))


def approx_heavy_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_routes(read_flight_records(spark, data_dir))


# ------------------------------------------------------------------ models
def cancellation_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cancellation_risk_model(load_flights(spark, data_dir, extra=True))


def arrival_delay_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.arrival_delay_model(load_flights(spark, data_dir, extra=True))


def airport_delay_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.airport_delay_clusters(load_flights(spark, data_dir), load_airports(spark, data_dir))
