"""Demand analytics over the ticket table.

Most results derive from one corridor aggregate: per ``(from_stop, to_stop)`` the row count, the
sum and non-null count of each measure, their means, the passenger standard deviation and the
passenger-weighted fare sum. It is a hash aggregate with a map-side partial step, so a corridor
holding a large share of the rows costs one partial row per task, not a hot reducer. Groups with
a null end are kept in it so that network totals, which count every row, can be read from the same
shuffle; corridor outputs drop them.

A corridor is the ordered pair of stop names compared exactly; revenue is the fare sum (not fare
times passengers); NaN fares count as null; a sum of no value is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.config import DAY_PARTITION, DemandTiers
from farebox.functions.columns import (
    CORRIDOR,
    both_ends,
    demand_tier,
    null_nan,
    round_half_even,
    traffic_tier,
    within_time,
)
from farebox.functions.numbering import number_rows, top_ranked


def ticket_measures(tickets: DataFrame) -> DataFrame:
    """The five columns the analytics read, with NaN fares as null."""
    return tickets.select("from_stop", "to_stop", "time", "passenger_count",
                          null_nan("fare").alias("fare"))


def corridor_totals(tickets: DataFrame) -> DataFrame:
    """Per ordered (from_stop, to_stop), null ends included as their own groups."""
    t = ticket_measures(tickets)
    return t.groupBy(*CORRIDOR).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("pax"),
        F.count("passenger_count").alias("pax_n"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("fare_sum"),
        F.count("fare").alias("fare_n"),
        F.avg("passenger_count").alias("pax_mean"),
        F.stddev_samp("passenger_count").alias("pax_std"),
        F.avg("fare").alias("fare_mean"),
        F.sum(F.col("fare") * F.col("passenger_count")).alias("fare_x_pax"),
    )


def corridors(tickets: DataFrame) -> DataFrame:
    """The corridor aggregate without groups that miss an end."""
    return corridor_totals(tickets).where(both_ends())


# ---------------------------------------------------------------- filters

def filter_time_range(tickets: DataFrame, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Rows with ``start <= time <= end``; each bound optional and inclusive. The predicate is
    a plain comparison on the stored column, so it reaches the Parquet scan."""
    cond = within_time("time", start, end)
    if cond is None:
        return tickets
    if DAY_PARTITION in tickets.columns:
        # A table laid out by day: bound the partition column too, so whole days are pruned.
        day = F.col(DAY_PARTITION)
        if start is not None:
            cond = cond & (day >= F.to_date(F.lit(start)))
        if end is not None:
            cond = cond & (day <= F.to_date(F.lit(end)))
    return tickets.where(cond)


def filter_stop(tickets: DataFrame, stop: str | None) -> DataFrame:
    """Rows that start or end at ``stop`` (exact text); a self-loop is kept once."""
    if stop is None:
        return tickets
    return tickets.where((F.col("from_stop") == F.lit(stop)) | (F.col("to_stop") == F.lit(stop)))


# ---------------------------------------------------------------- corridor outputs

def od_matrix(tickets: DataFrame) -> DataFrame:
    """Passenger and fare sums per corridor and the fare per passenger."""
    return corridors(tickets).select(
        "from_stop", "to_stop",
        F.col("pax").alias("passenger_count"),
        F.col("fare_sum").alias("fare"),
        F.try_divide(F.col("fare_sum"), F.col("pax")).alias("avg_fare"),
    )


def corridor_demand_tiers(tickets: DataFrame, tiers: DemandTiers = DemandTiers()) -> DataFrame:
    """Every corridor with its passenger total and demand tier."""
    return corridors(tickets).select(
        "from_stop", "to_stop", F.col("pax").alias("passenger_count"),
        demand_tier("pax", tiers).alias("demand_tier"))


def top_corridors(tickets: DataFrame, n: int | None = 20,
                  tiers: DemandTiers = DemandTiers()) -> DataFrame:
    """The busiest corridors, ranked, with their demand tier."""
    return top_corridors_from_totals(corridor_totals(tickets), n, tiers)


def top_corridors_from_totals(ct: DataFrame, n: int | None = 20,
                              tiers: DemandTiers = DemandTiers()) -> DataFrame:
    """Ranked busiest corridors from a corridor aggregate."""
    od = (ct.where(both_ends())
          .select("from_stop", "to_stop", F.col("pax").alias("passenger_count"),
                  F.col("fare_sum").alias("fare"),
                  F.try_divide(F.col("fare_sum"), F.col("pax")).alias("avg_fare"))
          .withColumn("demand_tier", demand_tier("passenger_count", tiers)))
    ranked = top_ranked(od, [F.col("passenger_count").desc(), "from_stop", "to_stop"], n)
    return ranked.select("rank", "from_stop", "to_stop", "passenger_count", "fare", "avg_fare",
                         "demand_tier")


def corridor_stats(tickets: DataFrame) -> DataFrame:
    """Per corridor: passenger total, mean and sample deviation, revenue and mean fare."""
    return corridors(tickets).select(
        "from_stop", "to_stop",
        F.col("pax").alias("total_passengers"),
        F.col("pax_mean").alias("avg_passengers"),
        F.col("pax_std").alias("std_passengers"),
        F.col("fare_sum").alias("total_revenue"),
        F.col("fare_mean").alias("avg_fare"),
    )


def corridor_report(tickets: DataFrame, n: int | None = 50) -> DataFrame:
    """The ``n`` busiest corridors with their statistics, ranked."""
    return busiest_corridors(corridor_stats(tickets), n)


def busiest_corridors(stats: DataFrame, n: int | None = 50) -> DataFrame:
    """The ``n`` busiest of the corridors in ``stats``, ranked."""
    ranked = top_ranked(stats,
                        [F.col("total_passengers").desc(), "from_stop", "to_stop"], n)
    return ranked.select("rank", "from_stop", "to_stop", "total_passengers", "avg_passengers",
                         "std_passengers", "total_revenue", "avg_fare")


def corridor_summary(tickets: DataFrame) -> DataFrame:
    """Number of corridors and mean passengers per corridor, over all corridors."""
    return summary_of_corridors(corridor_stats(tickets))


def summary_of_corridors(stats: DataFrame) -> DataFrame:
    """Number of corridors in ``stats`` and their mean passengers."""
    return stats.agg(F.count(F.lit(1)).alias("total_corridors"),
                     F.avg("total_passengers").alias("avg_corridor_demand"))


def origin_totals(tickets: DataFrame) -> DataFrame:
    """Passenger and fare sums per origin (rows with a null destination count), all origins
    ranked busiest first."""
    origins = (ticket_measures(tickets).where(F.col("from_stop").isNotNull())
               .groupBy("from_stop")
               .agg(F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("passenger_count"),
                    F.coalesce(F.sum("fare"), F.lit(0.0)).alias("fare")))
    ranked = number_rows(origins, [F.col("passenger_count").desc(), F.col("from_stop")], "rank")
    return ranked.select("rank", "from_stop", "passenger_count", "fare")


# ---------------------------------------------------------------- time of day

def hourly_demand(tickets: DataFrame) -> DataFrame:
    """Passenger and fare sums per hour of day over all dates; empty hours are absent."""
    t = ticket_measures(tickets).where(F.col("time").isNotNull())
    return (t.groupBy(F.hour("time").cast("long").alias("hour"))
            .agg(F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("passenger_count"),
                 F.coalesce(F.sum("fare"), F.lit(0.0)).alias("fare")))


def peak_hours(tickets: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest hours of day; the earlier hour wins ties."""
    return peak_hours_from_hourly(hourly_demand(tickets), n)


def peak_hours_from_hourly(hourly: DataFrame, n: int = 5) -> DataFrame:
    """Peak hours from an hourly demand table."""
    ranked = top_ranked(hourly, [F.col("passenger_count").desc(), "hour"], n)
    return ranked.select("rank", "hour", "passenger_count")


# ---------------------------------------------------------------- network

def network_summary(tickets: DataFrame) -> DataFrame:
    """Totals over every row (null stops included) and the number of corridors, read from the
    corridor aggregate so that one shuffle serves both."""
    return network_summary_from_totals(corridor_totals(tickets))


def network_summary_from_totals(ct: DataFrame) -> DataFrame:
    """Network totals from a corridor aggregate that keeps null-end groups."""
    return ct.agg(
        F.sum("pax").cast("long").alias("total_passengers"),
        F.coalesce(F.sum("fare_sum"), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(F.sum("fare_sum"), F.sum("fare_n")).alias("avg_fare"),
        F.count_if(both_ends()).cast("long").alias("unique_corridors"),
    ).select(F.coalesce("total_passengers", F.lit(0)).cast("long").alias("total_passengers"),
             "total_revenue", "avg_fare", "unique_corridors")


def dataset_stats(tickets: DataFrame) -> DataFrame:
    """Row count, distinct stop names over both ends, earliest and latest time."""
    totals = tickets.agg(F.count(F.lit(1)).cast("long").alias("total_rows"),
                         F.min("time").alias("earliest_time"), F.max("time").alias("latest_time"))
    n_stops = distinct_stops(tickets).agg(F.count(F.lit(1)).alias("unique_stops")).scalar()
    return totals.select("total_rows", n_stops.cast("long").alias("unique_stops"),
                         "earliest_time", "latest_time")


# ---------------------------------------------------------------- stops

def distinct_stops(tickets: DataFrame) -> DataFrame:
    """Every non-null stop name seen at either end."""
    ends = tickets.select(F.explode(F.array("from_stop", "to_stop")).alias("stop"))
    return ends.where(F.col("stop").isNotNull()).distinct()


def stop_demand(tickets: DataFrame, min_demand: int = 0,
                tiers: DemandTiers = DemandTiers()) -> DataFrame:
    """Boarding, alighting and their sum per stop; a self-loop counts on both sides. Each row
    is split into its two ends inside the scan stage and partially aggregated by stop there, so
    the one shuffle carries at most one row per stop and task."""
    t = tickets.select("from_stop", "to_stop", "passenger_count")
    return _stop_demand_from_ends(t, "passenger_count", min_demand, tiers)


def _stop_demand_from_ends(rows: DataFrame, pax: str, min_demand: int, tiers: DemandTiers) -> DataFrame:
    zero = F.lit(0).cast("long")
    ends = rows.select(F.inline(F.array(
        F.struct(F.col("from_stop").alias("stop"), F.col(pax).alias("b"), zero.alias("a")),
        F.struct(F.col("to_stop").alias("stop"), zero.alias("b"), F.col(pax).alias("a")),
    )))
    per_stop = (ends.where(F.col("stop").isNotNull()).groupBy("stop")
                .agg(F.coalesce(F.sum("b"), zero).cast("long").alias("boarding"),
                     F.coalesce(F.sum("a"), zero).cast("long").alias("alighting")))
    out = per_stop.withColumn("total_demand", (F.col("boarding") + F.col("alighting")).cast("long"))
    return (out.where(F.col("total_demand") >= F.lit(min_demand))
            .withColumn("traffic", traffic_tier("total_demand", tiers))
            .select("stop", "boarding", "alighting", "total_demand", "traffic"))


def stop_demand_from_totals(ct: DataFrame, min_demand: int = 0,
                            tiers: DemandTiers = DemandTiers()) -> DataFrame:
    """Stop demand from a corridor aggregate (null ends kept)."""
    return _stop_demand_from_ends(ct.select("from_stop", "to_stop", "pax"), "pax", min_demand, tiers)


def stop_peak_hour(tickets: DataFrame, default_hour: int = 8) -> DataFrame:
    """Per stop, the hour of day with most passengers over rows touching it (a self-loop once);
    the earliest hour wins ties; ``default_hour`` when no touching row has a time."""
    t = tickets.select("from_stop", "to_stop", "passenger_count",
                       F.hour("time").cast("long").alias("hour"))
    touching = t.select(F.explode(F.array_distinct(F.array("from_stop", "to_stop"))).alias("stop"),
                        "hour", "passenger_count").where(F.col("stop").isNotNull())
    per_hour = touching.groupBy("stop", "hour").agg(
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("pax"))
    return _peak_from_stop_hours(per_hour, default_hour)


def _peak_from_stop_hours(per_hour: DataFrame, default_hour: int) -> DataFrame:
    best = per_hour.groupBy("stop").agg(F.max(F.when(
        F.col("hour").isNotNull(),
        F.struct(F.col("pax"), (-F.col("hour")).alias("neg_hour")))).alias("best"))
    return best.select(
        "stop",
        F.coalesce(-F.col("best.neg_hour"), F.lit(default_hour)).cast("long").alias("peak_hour"),
        F.col("best.pax").alias("peak_passengers"))


def od_heatmap(tickets: DataFrame, n: int = 20) -> DataFrame:
    """Dense passenger grid between the first ``n`` stops in code-point order, zero-filled.

    The ``n`` stop names are gathered into one array (bounded by ``n``), the grid is two
    ``posexplode`` steps over it, and only ticket rows whose both ends are in the list are
    aggregated."""
    first = distinct_stops(tickets).orderBy("stop").limit(int(n))
    grid = _grid(first)
    listed = F.broadcast(first)
    t = (tickets.select("from_stop", "to_stop", "passenger_count")
         .join(listed.withColumnRenamed("stop", "from_stop"), "from_stop", "left_semi")
         .join(listed.withColumnRenamed("stop", "to_stop"), "to_stop", "left_semi"))
    sums = t.groupBy(*CORRIDOR).agg(F.sum("passenger_count").alias("pax"))
    return (grid.join(sums, list(CORRIDOR), "left")
            .select(F.col("row_index").cast("long"), F.col("col_index").cast("long"),
                    "from_stop", "to_stop",
                    F.coalesce("pax", F.lit(0)).cast("long").alias("passenger_count")))


def _grid(first: DataFrame) -> DataFrame:
    names = first.agg(F.sort_array(F.collect_list("stop")).alias("names"))
    return (names.select(F.posexplode("names").alias("row_index", "from_stop"), "names")
            .select("row_index", "from_stop", F.posexplode("names").alias("col_index", "to_stop")))


def heatmap_from_totals(ct: DataFrame, n: int = 20) -> DataFrame:
    """The heatmap from a corridor aggregate (null ends kept): the stop list comes from its ends
    and the cells from its passenger sums."""
    ends = ct.select(F.explode(F.array("from_stop", "to_stop")).alias("stop")).where(F.col("stop").isNotNull())
    first = ends.distinct().orderBy("stop").limit(int(n))
    sums = ct.where(both_ends()).select("from_stop", "to_stop", "pax")
    return (_grid(first).join(sums, list(CORRIDOR), "left")
            .select(F.col("row_index").cast("long"), F.col("col_index").cast("long"),
                    "from_stop", "to_stop",
                    F.coalesce("pax", F.lit(0)).cast("long").alias("passenger_count")))


def corridor_lines(tickets: DataFrame, stops: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` busiest corridors with coordinates at both ends; a corridor with an end that is
    not a mapped stop is dropped and the others keep their rank."""
    return corridor_lines_from_totals(corridor_totals(tickets), stops, n)


def corridor_lines_from_totals(ct: DataFrame, stops: DataFrame, n: int = 15) -> DataFrame:
    """Corridor lines from a corridor aggregate."""
    top = top_ranked(ct.where(both_ends()).select("from_stop", "to_stop", F.col("pax").alias("passenger_count")),
                     [F.col("passenger_count").desc(), "from_stop", "to_stop"], n)
    mapped = stops.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("name", "lat", "lng")
    src = mapped.select(F.col("name").alias("from_stop"), F.col("lat").alias("from_lat"),
                        F.col("lng").alias("from_lng"))
    dst = mapped.select(F.col("name").alias("to_stop"), F.col("lat").alias("to_lat"),
                        F.col("lng").alias("to_lng"))
    return (top.join(src, "from_stop").join(dst, "to_stop")
            .select("rank", "from_stop", "to_stop", "passenger_count", "from_lat", "from_lng",
                    "to_lat", "to_lng"))


def stop_demand_map(tickets: DataFrame, stops: DataFrame, min_demand: int = 0,
                    tiers: DemandTiers = DemandTiers()) -> DataFrame:
    """Stop demand with peak hour, traffic tier and coordinates."""
    return _stop_map(stop_demand(tickets, min_demand, tiers), stop_peak_hour(tickets), stops)


def _stop_map(demand: DataFrame, peak: DataFrame, stops: DataFrame) -> DataFrame:
    peak = peak.select("stop", "peak_hour")
    coords = stops.select(F.col("name").alias("stop"), "lat", "lng")
    return (demand.join(peak, "stop", "left").join(coords, "stop", "left")
            .select("stop", "boarding", "alighting", "total_demand", "peak_hour", "traffic",
                    "lat", "lng"))


def stop_demand_comparison(tickets: DataFrame, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
    """Stop demand in two inclusive time windows side by side: one row per stop seen in either,
    zeros where a stop has no rows in a window, the change and the change in percent of the
    first window (null when that is 0). One scan: each row is tagged with its window."""
    in_first = within_time("time", *first)
    in_second = within_time("time", *second)
    t = tickets.select("from_stop", "to_stop", "passenger_count",
                       in_first.alias("_w1"), in_second.alias("_w2")).where(F.col("_w1") | F.col("_w2"))
    ends = t.select(F.inline(F.array(
        F.struct(F.col("from_stop").alias("stop"), F.col("passenger_count").alias("pax"), F.col("_w1").alias("w1"), F.col("_w2").alias("w2")),
        F.struct(F.col("to_stop").alias("stop"), F.col("passenger_count").alias("pax"), F.col("_w1").alias("w1"), F.col("_w2").alias("w2")),
    ))).where(F.col("stop").isNotNull())
    zero = F.lit(0).cast("long")
    per_stop = ends.groupBy("stop").agg(
        F.coalesce(F.sum(F.when(F.col("w1"), F.col("pax"))), zero).cast("long").alias("first_demand"),
        F.coalesce(F.sum(F.when(F.col("w2"), F.col("pax"))), zero).cast("long").alias("second_demand"))
    change = (F.col("second_demand") - F.col("first_demand")).cast("long")
    return per_stop.select(
        "stop", "first_demand", "second_demand", change.alias("change"),
        round_half_even(F.try_divide(change.cast("double"), F.col("first_demand").cast("double")) * F.lit(100.0), 2)
        .alias("change_pct"))


def corridor_hourly_profile(tickets: DataFrame) -> DataFrame:
    """Passengers and fares per corridor and hour of day (all dates pooled), with the hour's
    share of the corridor's timed passengers. The share uses a window per corridor over at most
    24 rows."""
    t = ticket_measures(tickets).where(both_ends() & F.col("time").isNotNull())
    per_hour = t.groupBy("from_stop", "to_stop", F.hour("time").cast("long").alias("hour")).agg(
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("passenger_count"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("fare"))
    total = F.sum("passenger_count").over(Window.partitionBy("from_stop", "to_stop"))
    return per_hour.withColumn(
        "share_pct", round_half_even(F.try_divide(F.col("passenger_count").cast("double"), total.cast("double"))
                                     * F.lit(100.0), 2))



# ---------------------------------------------------------------- one pass for a report

def demand_cube(tickets: DataFrame) -> DataFrame:
    """Per (from_stop, to_stop, hour of day): row count, passenger and fare sums and non-null
    counts. Null ends and a null hour are groups of their own. It has at most corridors x 25
    rows, so a report can aggregate the ticket table once into it and derive every output."""
    t = ticket_measures(tickets)
    return t.groupBy("from_stop", "to_stop", F.hour("time").cast("long").alias("hour")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("pax"),
        F.count("passenger_count").alias("pax_n"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("fare_sum"),
        F.count("fare").alias("fare_n"))


def cube_corridor_totals(cube: DataFrame) -> DataFrame:
    """Corridor totals (null ends kept) from the demand cube."""
    return cube.groupBy(*CORRIDOR).agg(
        F.sum("row_count").cast("long").alias("row_count"), F.sum("pax").cast("long").alias("pax"),
        F.sum("pax_n").cast("long").alias("pax_n"), F.sum("fare_sum").alias("fare_sum"),
        F.sum("fare_n").cast("long").alias("fare_n"))


def cube_hourly(cube: DataFrame) -> DataFrame:
    """Hourly demand from the demand cube."""
    return (cube.where(F.col("hour").isNotNull()).groupBy("hour")
            .agg(F.sum("pax").cast("long").alias("passenger_count"), F.sum("fare_sum").alias("fare")))


def cube_stop_peak_hour(cube: DataFrame, default_hour: int = 8) -> DataFrame:
    """Stop peak hours from the demand cube (a self-loop touches its stop once)."""
    touching = cube.select(F.explode(F.array_distinct(F.array("from_stop", "to_stop"))).alias("stop"),
                           "hour", "pax").where(F.col("stop").isNotNull())
    per_hour = touching.groupBy("stop", "hour").agg(F.sum("pax").cast("long").alias("pax"))
    return _peak_from_stop_hours(per_hour, default_hour)


def stop_map_from_cube(cube: DataFrame, stops: DataFrame, min_demand: int = 0,
                       tiers: DemandTiers = DemandTiers()) -> DataFrame:
    """The stop map from the demand cube."""
    ct = cube_corridor_totals(cube)
    return _stop_map(stop_demand_from_totals(ct, min_demand, tiers), cube_stop_peak_hour(cube), stops)
