"""Ticket analytics jobs: ``(spark, data_dir, **params) -> DataFrame``.

Each job reads the ticket table of ``data_dir`` (and the stop dimension where needed) and runs
the operators of ``farebox.operators``. Jobs that stand for a whole report also build, and write
under the session's output folder, the companion outputs of that report; they return the main
result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from farebox.config import DAY_PARTITION
from farebox.operators import breaks, demand, fares, forecast, profit, recommend, scenarios, stop_names
from farebox.sources.sinks import write_parquet, write_recommendations_json
from farebox.sources.tables import read_table
from farebox.session import new_run_dir, reliable_checkpoint


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


# ---------------------------------------------------------------- demand

def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger and fare totals per directed corridor."""
    return demand.od_matrix(_tickets(spark, data_dir))


def corridor_demand_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corridor labelled High Demand, Medium or Low by its passenger total."""
    return demand.corridor_demand_tiers(_tickets(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger and fare totals per hour of day, all dates pooled."""
    return demand.hourly_demand(_tickets(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` busiest hours of day."""
    return demand.peak_hours(_tickets(spark, data_dir), n)


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, revenue, mean fare per row and number of corridors."""
    return demand.network_summary(_tickets(spark, data_dir))


def od_heatmap(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Dense n x n passenger grid between the first stops in name order."""
    return demand.od_heatmap(_tickets(spark, data_dir), n)


def od_matrix_report(spark: SparkSession, data_dir: str, start_time: str | None = None,
                     end_time: str | None = None, stop: str | None = None, n: int = 20,
                     output_dir: str | None = None) -> DataFrame:
    """The OD analytics report: filter by time and stop, rank the busiest corridors with demand
    tiers, and write the hourly demand, peak hours, heatmap and network summary of the same
    filtered rows next to them."""
    t = demand.filter_stop(demand.filter_time_range(_tickets(spark, data_dir), start_time, end_time), stop)
    out = output_dir or new_run_dir(spark, "od_matrix_report")
    # One scan of the ticket table: every output derives from the (corridor, hour) cube, kept
    # for the duration of the report (it is bounded by corridors x 25 rows).
    cube = demand.demand_cube(t).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ct = demand.cube_corridor_totals(cube)
        hourly = write_parquet(demand.cube_hourly(cube), f"{out}/hourly_demand")
        write_parquet(demand.peak_hours_from_hourly(hourly), f"{out}/peak_hours")
        write_parquet(demand.heatmap_from_totals(ct), f"{out}/heatmap")
        write_parquet(demand.network_summary_from_totals(ct), f"{out}/network_summary")
        return write_parquet(demand.top_corridors_from_totals(ct, n), f"{out}/top_corridors")
    finally:
        cube.unpersist()


def corridor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-corridor passenger totals, mean, spread and fare statistics."""
    return demand.corridor_stats(_tickets(spark, data_dir))


def corridor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of corridors and their mean passenger demand."""
    return demand.corridor_summary(_tickets(spark, data_dir))


def corridor_report(spark: SparkSession, data_dir: str, n: int = 50,
                    output_dir: str | None = None) -> DataFrame:
    """The busiest corridors with statistics, plus the summary over all corridors."""
    stats = reliable_checkpoint(demand.corridor_stats(_tickets(spark, data_dir)))
    out = output_dir or new_run_dir(spark, "corridor_report")
    write_parquet(demand.summary_of_corridors(stats), f"{out}/summary")
    return write_parquet(demand.busiest_corridors(stats, n), f"{out}/corridors")


def origin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger and fare totals per origin stop, ranked busiest first."""
    return demand.origin_totals(_tickets(spark, data_dir))


def tickets_in_time_range(spark: SparkSession, data_dir: str, start_time: str | None = None,
                          end_time: str | None = None) -> DataFrame:
    """Ticket rows with time inside optional inclusive bounds."""
    return demand.filter_time_range(_tickets(spark, data_dir), start_time, end_time).drop(DAY_PARTITION)


def tickets_touching_stop(spark: SparkSession, data_dir: str,
                          stop: str = "Velora Bus Station") -> DataFrame:
    """Ticket rows that start or end at ``stop``."""
    return demand.filter_stop(_tickets(spark, data_dir), stop).drop(DAY_PARTITION)


def stop_demand(spark: SparkSession, data_dir: str, min_demand: int = 0) -> DataFrame:
    """Boarding, alighting and total passengers per stop with a traffic tier."""
    return demand.stop_demand(_tickets(spark, data_dir), min_demand)


def stop_demand_for_window(spark: SparkSession, data_dir: str,
                           start_time: str = "2026-01-01 00:00:00",
                           end_time: str = "2026-01-12 23:59:59", min_demand: int = 0) -> DataFrame:
    """Stop demand for a time window, for comparing periods."""
    t = demand.filter_time_range(_tickets(spark, data_dir), start_time, end_time)
    return demand.stop_demand(t, min_demand)


def stop_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour of day of every stop."""
    return demand.stop_peak_hour(_tickets(spark, data_dir))


def corridor_lines(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The busiest corridors with coordinates at both ends."""
    return demand.corridor_lines(_tickets(spark, data_dir), read_table(spark, data_dir, "stops"), n)


def stop_demand_map(spark: SparkSession, data_dir: str, min_demand: int = 0,
                    output_dir: str | None = None) -> DataFrame:
    """The stop map: demand, peak hour, tier and coordinates per stop, plus corridor lines."""
    t, stops = _tickets(spark, data_dir), read_table(spark, data_dir, "stops")
    out = output_dir or new_run_dir(spark, "stop_demand_map")
    # One scan of the ticket table: the map and the lines derive from the cube.
    cube = demand.demand_cube(t).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(demand.corridor_lines_from_totals(demand.cube_corridor_totals(cube), stops),
                      f"{out}/corridor_lines")
        return write_parquet(demand.stop_map_from_cube(cube, stops, min_demand), f"{out}/stops")
    finally:
        cube.unpersist()


def distinct_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop name seen at either end of a ticket row."""
    return demand.distinct_stops(_tickets(spark, data_dir))


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct stops and time range of the ticket table."""
    return demand.dataset_stats(_tickets(spark, data_dir))


# ---------------------------------------------------------------- profit

def profitability_report(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Revenue, cost, profit and margin per corridor with loss actions; writes the summary and
    the profitable and loss-making top lists next to it."""
    routes = profit.route_profitability(_tickets(spark, data_dir))
    out = output_dir or new_run_dir(spark, "profitability_report")
    routes = write_parquet(routes, f"{out}/routes")
    write_parquet(profit.profitability_summary(routes), f"{out}/summary")
    write_parquet(profit.profitable_routes(routes), f"{out}/profitable")
    write_parquet(profit.loss_making_routes(routes), f"{out}/loss_making")
    return routes


def profitability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network revenue, cost, profit, winner and loser counts and mean margin."""
    return profit.profitability_summary(profit.route_profitability(_tickets(spark, data_dir)))


def profitable_routes(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` most profitable corridors."""
    return profit.profitable_routes(profit.route_profitability(_tickets(spark, data_dir)), n)


def loss_making_routes(spark: SparkSession, data_dir: str, n: int = 15,
                       worst_first: bool = False) -> DataFrame:
    """Listed loss-making corridors, mildest first unless ``worst_first``."""
    return profit.loss_making_routes(profit.route_profitability(_tickets(spark, data_dir)), n, worst_first)


def route_profitability_per_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corridor profit at a flat cost per passenger, with network totals."""
    return profit.route_profitability_per_passenger(_tickets(spark, data_dir))


def route_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corridor statistics with the mean-fare cost model."""
    return profit.route_economics(_tickets(spark, data_dir))


def route_fare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookable routes with estimated distance and slab fare."""
    return profit.route_fare_catalog(_tickets(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row dashboard of volume, totals and profit counts."""
    return profit.dashboard_kpis(_tickets(spark, data_dir))


# ---------------------------------------------------------------- scenarios

def whatif_scenarios(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     consistent_baseline: bool = False) -> DataFrame:
    """Projection of the 5 x 5 planning grid, with verdicts; writes the verdict percentages."""
    proj = scenarios.scenario_projection(_tickets(spark, data_dir), scenarios.scenario_grid(spark),
                                         consistent_baseline=consistent_baseline)
    out = output_dir or new_run_dir(spark, "whatif_scenarios")
    proj = write_parquet(proj, f"{out}/projection")
    write_parquet(scenarios.scenario_verdict(proj), f"{out}/verdict")
    return proj


def scenario_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROI verdict and percentage changes for the planning grid."""
    proj = scenarios.scenario_projection(_tickets(spark, data_dir), scenarios.scenario_grid(spark))
    return scenarios.scenario_verdict(proj)


def scenario_projection_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger-weighted projection of the planning grid."""
    return scenarios.scenario_projection_weighted(_tickets(spark, data_dir), scenarios.scenario_grid(spark))


# ---------------------------------------------------------------- recommendations

def _economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route economics stored once per job: the rules, their thresholds (scalar subqueries) and
    the summary all read it, so the ticket table is aggregated a single time."""
    return reliable_checkpoint(profit.route_economics(_tickets(spark, data_dir)))


def recommend_fare(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Fare-increase recommendations."""
    econ = _economics(spark, data_dir)
    return recommend.recommend_fare(econ, n).select(
        "rank", "from_stop", "to_stop", "route_name", "priority", "profit_margin", "change_pct",
        "new_fare", "revenue_change_pct", "passenger_change_pct", "expected_profit_impact",
        "confidence")


def recommend_frequency(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Frequency-increase recommendations."""
    econ = _economics(spark, data_dir)
    return recommend.recommend_frequency(econ, n).drop("total_revenue")


def recommend_capacity(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Smaller-bus recommendations."""
    econ = _economics(spark, data_dir)
    return recommend.recommend_capacity(econ, n).drop("total_revenue")


def route_recommendations(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """The recommendation run: all rules by priority; writes one JSON document per
    recommendation and the run summary."""
    econ = _economics(spark, data_dir)
    out = output_dir or new_run_dir(spark, "route_recommendations")
    recs = write_parquet(recommend.recommendations(econ), f"{out}/recommendations")
    write_recommendations_json(recs, f"{out}/json")
    write_parquet(recommend.recommendation_summary(econ, recs), f"{out}/summary")
    return recs


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the recommendation run."""
    econ = _economics(spark, data_dir)
    return recommend.recommendation_summary(econ, recommend.recommendations(econ))


def stop_demand_comparison(spark: SparkSession, data_dir: str,
                           first_start: str = "2025-12-20 00:00:00", first_end: str = "2025-12-31 23:59:59",
                           second_start: str = "2026-01-01 00:00:00",
                           second_end: str = "2026-01-12 23:59:59") -> DataFrame:
    """Stop demand in two periods side by side, with the change."""
    return demand.stop_demand_comparison(_tickets(spark, data_dir), (first_start, first_end),
                                         (second_start, second_end))


def corridor_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and fares per corridor and hour of day, with each hour's share."""
    return demand.corridor_hourly_profile(_tickets(spark, data_dir))


def match_stop_names(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Match every stop spelling in tickets to the stop list; write the ticket table with the listed names
    and the spellings that no or several listed stops fit."""
    tickets, out = _tickets(spark, data_dir), output_dir or new_run_dir(spark, "match_stop_names")
    matches = write_parquet(stop_names.match_stop_names(tickets, read_table(spark, data_dir, "stops")), f"{out}/matches")
    write_parquet(stop_names.repair_stop_names(tickets, matches), f"{out}/tickets")
    write_parquet(matches.where("matched_stop IS NULL"), f"{out}/unmatched")
    return matches


def corridor_demand_forecast(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forecast daily passengers per corridor for the coming week; write the test error on the last known
    week beside that of repeating the week before."""
    out = output_dir or new_run_dir(spark, "corridor_demand_forecast")
    result = write_parquet(forecast.corridor_demand_forecast(_tickets(spark, data_dir)), f"{out}/forecast")
    write_parquet(forecast.forecast_error(result), f"{out}/test_error")
    return result.drop("week_before")


def corridor_demand_breaks(spark: SparkSession, data_dir: str, min_days: int = 28) -> DataFrame:
    """The date on which each corridor's daily demand moved to another level."""
    return breaks.corridor_demand_breaks(_tickets(spark, data_dir), min_days)


def plan_fares(spark: SparkSession, data_dir: str, max_loss_pct: float = 5.0, output_dir: str | None = None) -> DataFrame:
    """The fare change per corridor that together earn the most without losing more than ``max_loss_pct`` percent of
    the passengers; writes passengers and revenue of the network before and after."""
    out = output_dir or new_run_dir(spark, "plan_fares")
    plan = write_parquet(fares.plan_fares(_tickets(spark, data_dir), max_loss_pct), f"{out}/plan")
    write_parquet(fares.plan_totals(plan), f"{out}/totals")
    return plan
