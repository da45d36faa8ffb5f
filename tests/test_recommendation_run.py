"""The recommendation run is the three rule outputs in order, high priority first, and its JSON
documents and summary agree with it."""

from __future__ import annotations

import glob
import json

from helpers import as_dicts

from farebox.operators import profit, recommend
from farebox.plans import analytics
from farebox.sources.tables import read_table


def test_run_is_rules_in_priority_order(spark, sf001, scratch_dir):
    econ = profit.route_economics(read_table(spark, sf001, "tickets"))
    parts = []
    for rule, df in (("fare_adjustment", recommend.recommend_fare(econ)),
                     ("frequency_adjustment", recommend.recommend_frequency(econ)),
                     ("capacity_adjustment", recommend.recommend_capacity(econ))):
        parts += [(rule, r["priority"], r["from_stop"], r["to_stop"]) for r in as_dicts(df, ["rank"])]
    want = [p for p in parts if p[1] == "high"] + [p for p in parts if p[1] == "medium"]
    recs = analytics.route_recommendations(spark, sf001, output_dir=scratch_dir + "/recs")
    got = [(r["rule"], r["priority"], r["from_stop"], r["to_stop"]) for r in as_dicts(recs, ["position"])]
    assert got == want
    assert all(len(r["reasoning"]) == 3 for r in recs.collect())
    docs = [json.loads(line) for f in glob.glob(scratch_dir + "/recs/json/*.json") for line in open(f, encoding="utf-8")]
    assert sorted(d["position"] for d in docs) == list(range(1, len(want) + 1))
    summary = spark.read.parquet(scratch_dir + "/recs/summary").first()
    assert summary["total_recommendations"] == len(want)
    assert summary["high_priority_count"] == sum(1 for w in want if w[1] == "high")
