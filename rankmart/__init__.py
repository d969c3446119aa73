"""rankmart: rank scored disease-target associations at scale on Spark.

The package is organised by what code does:

* ``sources``   -- reading release tables, landing releases, seed CSVs, generated series.
* ``functions`` -- column expressions (keys, safe arithmetic, URL parts, decoders, answer parsing).
* ``operators`` -- DataFrame -> DataFrame building blocks (ranking, lookups, reshaping, checks...).
* ``plans``     -- end-to-end jobs over a data folder, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs (ingest, running monitors, dictionary upkeep).
"""

__version__ = "0.1.0"
