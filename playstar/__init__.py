"""playstar: JSON event logs and catalogue files to an analytics-ready star schema on Spark.

The library loads raw JSON lines into typed staging tables, derives a song-play fact and four
dimensions, checks constraints as it writes, and stores the results as bucketed, sorted
Parquet tables. Around that core it offers data-quality reports, listening analytics,
incremental and streaming loads, and a few learned models over the same tables.

Every transform is a function from DataFrames to DataFrames; I/O sits at the edges
(``playstar.sources`` for reading, ``playstar.operators.tables`` for writing).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
