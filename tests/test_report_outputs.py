"""The report jobs derive all outputs from one aggregate; each output equals the standalone
operator over the same filtered rows."""

from __future__ import annotations

from compare import assert_same_rows

from farebox.operators import demand
from farebox.plans import analytics
from farebox.sources.tables import read_table


def test_od_report_outputs_match_operators(spark, sf001, scratch_dir):
    start, end, stop = "2025-06-01 00:00:00", "2025-12-31 23:59:59", "Velora Bus Station"
    out = scratch_dir + "/od"
    top = analytics.od_matrix_report(spark, sf001, start, end, stop, 20, output_dir=out)
    t = demand.filter_stop(demand.filter_time_range(read_table(spark, sf001, "tickets"), start, end), stop)
    pairs = [(top, demand.top_corridors(t, 20)),
             (spark.read.parquet(out + "/hourly_demand"), demand.hourly_demand(t)),
             (spark.read.parquet(out + "/peak_hours"), demand.peak_hours(t)),
             (spark.read.parquet(out + "/heatmap"), demand.od_heatmap(t)),
             (spark.read.parquet(out + "/network_summary"), demand.network_summary(t))]
    for got, want in pairs:
        assert_same_rows(got.toPandas(), want.toPandas())


def test_stop_map_outputs_match_operators(spark, sf001, scratch_dir):
    out = scratch_dir + "/map"
    got = analytics.stop_demand_map(spark, sf001, output_dir=out)
    t, stops = read_table(spark, sf001, "tickets"), read_table(spark, sf001, "stops")
    assert_same_rows(got.toPandas(), demand.stop_demand_map(t, stops).toPandas())
    assert_same_rows(spark.read.parquet(out + "/corridor_lines").toPandas(),
                     demand.corridor_lines(t, stops).toPandas())
