"""CSV export jobs: corridor sums and the full ticket table, with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.config import DAY_PARTITION
from farebox.operators import demand
from farebox.session import new_run_dir
from farebox.sources.sinks import read_csv, write_csv
from farebox.sources.tables import read_table


def export_corridors_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write passenger and fare sums per corridor as CSV and return the rows read back."""
    od = demand.od_matrix(read_table(spark, data_dir, "tickets")).select(
        "from_stop", "to_stop", "passenger_count", "fare")
    path = output_dir or f"{new_run_dir(spark, 'export_corridors_csv')}/csv"
    write_csv(od, path)
    return read_csv(spark, path, od.schema)


def export_tickets_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every ticket row as CSV (time as ``yyyy-MM-dd HH:mm:ss``) and return the rows."""
    tickets = read_table(spark, data_dir, "tickets").drop(DAY_PARTITION)
    path = output_dir or f"{new_run_dir(spark, 'export_tickets_csv')}/csv"
    write_csv(tickets, path)
    return tickets
