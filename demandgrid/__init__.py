"""demandgrid: hourly pickup-demand analytics and forecasting on Spark.

The library turns a raw trip log into a zero-filled zone-by-hour pickup panel,
profiles it, joins weather and calendar features, and fits, tunes and scores
regression models on chronological splits. Every step is a DataFrame
transformation or a pyspark.ml stage; results come back as DataFrames.

Packages:
    functions  column expressions: grid cells, hour buckets, feature templates
    sources    typed readers and writers: trips, exports, weather, tables, CSV, JDBC
    operators  DataFrame -> DataFrame steps: panel build, ids, splits, profiles, encoding
    models     baselines, least squares, trees, clusters, SVR, neural network, tuning
    plans      end-to-end jobs that read tables from a folder and return a DataFrame
    streaming  incremental counting from a trip stream and panel refresh
"""

__version__ = "0.1.0"
