"""End-to-end jobs: each reads the input tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir)``.  Heavy intermediate
tables (typed readings, fences, forecasting tables) are written once below
the cluster's shared folder (``spark.checkpoint.dir``) and read back, which
cuts lineage and lets a job survive lost executors without recomputing from
the raw lines.
"""
