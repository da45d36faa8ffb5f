"""farebox: bus ticket, booking and service analytics as Spark DataFrame jobs.

The package is organised the way a Spark job is put together:

* ``farebox.sources``   - table readers with fixed schemas, the raw upload reader and the sinks.
* ``farebox.functions`` - column expressions shared by every operator (null handling, rounding,
  tiers, ids, time parsing) and the distributed row numbering used for ranked lists.
* ``farebox.operators`` - DataFrame-to-DataFrame operators: demand, profit, scenarios,
  recommendations, upload quality, bookings, complaints, crew, registrations and fleet.
* ``farebox.plans``     - end-to-end jobs ``(spark, data_dir, **params) -> DataFrame`` that read the
  tables, run the operators and write their side outputs.
* ``farebox.streaming`` - Structured Streaming versions of the demand totals and the booking feed.
"""

__version__ = "0.1.0"
