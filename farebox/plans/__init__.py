"""End-to-end jobs: ``(spark, data_dir, **params) -> DataFrame``."""
