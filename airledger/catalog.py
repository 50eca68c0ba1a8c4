"""Registry of the reports and streaming jobs exposed by the CLI. Their parameter names identify their input tables."""

import inspect
from collections.abc import Callable

from airledger.models import anomalies, destination, duration, forecast, usage
from airledger.operators import notifications
from airledger.reports.estimates import one_pass, transponders
from airledger.reports.fleet import activity, conflicts, registrations, sequences
from airledger.reports.network import journeys, structure
from airledger.reports.quality import coverage, delivery, values
from airledger.reports.summary import audit, breakdowns, destinations, history
from airledger.reports.traffic import airborne, airports, routes
from airledger.reports.uploads import lines, repeats
from airledger.streaming.hourly_arrivals import hourly_arrivals
from airledger.streaming.transponder_sessions import transponder_sessions
from airledger.streaming.transponder_state import transponder_state
from airledger.streaming.unannounced_uploads import unannounced_uploads
from airledger.streaming.work_queue import work_queue


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


REPORTS = _index_by_name(
    destinations.destination_counts,
    destinations.top_destination,
    audit.summary_audit,
    breakdowns.summary_by_period,
    breakdowns.summary_by_operator_and_type,
    history.summary_history,
    history.summary_at_request,
    lines.violations,
    lines.rejection_reasons,
    notifications.parse_notifications,
    repeats.duplicate_uploads,
    repeats.landing_overlap,
    values.column_profile,
    values.plausibility_audit,
    delivery.load_lateness,
    delivery.daily_volume_gaps,
    coverage.coverage_grid,
    coverage.airport_locations,
    coverage.infer_missing_destinations,
    airports.airport_daily_traffic,
    airports.airport_peak_hour,
    routes.top_destinations_per_origin,
    routes.route_changes,
    routes.route_statistics,
    airborne.airborne_peaks,
    activity.rolling_transponders,
    activity.aircraft_utilisation,
    sequences.aircraft_turnarounds,
    sequences.stitch_split_tracks,
    conflicts.transponder_conflicts,
    registrations.registration_history,
    registrations.airframe_identities,
    structure.airport_pagerank,
    structure.airport_components,
    structure.airport_communities,
    journeys.earliest_arrival,
    transponders.approx_unique_transponders,
    one_pass.approx_popular_routes,
    one_pass.approx_duration_quantiles,
    duration.flight_duration_model,
    destination.destination_model,
    forecast.arrivals_forecast,
    usage.aircraft_usage_clusters,
    anomalies.flight_anomaly_scores,
)

STREAMS = _index_by_name(
    hourly_arrivals,
    transponder_state,
    transponder_sessions,
    work_queue,
    unannounced_uploads,
)


def get_required_tables(function: Callable) -> list[str]:
    """Return the input tables of a report or streaming job: its required parameters, excluding ``store``."""
    params = inspect.signature(function).parameters.values()
    return [
        param.name
        for param in params
        if param.default is param.empty and param.name != "store"
    ]
