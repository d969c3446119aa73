"""End-to-end jobs over a data folder.

Each job is a function ``(spark, data_dir, **parameters) -> DataFrame`` that reads the folder's
tables (see ``rankmart.sources.tables``), applies operators and returns the result lazily; jobs
that materialise a table write it under the session's checkpoint folder and return it read back.
Parameters default to the production values (current release '26.03', top 20, ...).
"""

CURRENT_RELEASE = "26.03"
PREVIOUS_RELEASE = "25.12"
