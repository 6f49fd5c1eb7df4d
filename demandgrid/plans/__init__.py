"""End-to-end jobs.

Each job takes a SparkSession and the folder holding the input tables
(``trip_records.parquet``, ``zone_hour_counts.parquet``,
``weather_daily.parquet``, ``weather_hourly.parquet``) and returns a
DataFrame. Jobs that store tables write them under a fresh folder inside the
shared work folder (``spark.checkpoint.dir``).
"""
