"""Air-quality analytics for transit networks on Apache Spark.

The package turns raw sensor-file lines, a station catalogue and ordered
route segments into cleaned readings, outlier fences, a weighted pollution
index, hourly profiles, station graphs, per-station forecasts and k-means
zones.  Every operator takes and returns Spark DataFrames, so one plan serves
any number of stations and grows with the cluster.

Layout:

* ``functions``  -- Column expressions (measure parsing, level scores, the
  pollution index, the 32-bit station hash, wall-clock time parsing).
* ``sources``    -- table loading, delimited-text reading and graph-file sinks.
* ``operators``  -- DataFrame-in, DataFrame-out building blocks.
* ``plans``      -- end-to-end jobs that read the tables from a folder.
* ``streaming``  -- Structured Streaming versions of ingestion and profiles.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
