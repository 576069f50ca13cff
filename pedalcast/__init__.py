"""pedalcast: station availability and weather analytics on Spark.

The package turns bike-share feeds (station readings polled every few
minutes, hourly weather observations and forecasts) into history,
snapshot, profile and forecast tables, and fits and applies the
availability forecast model.  Everything is a DataFrame operator, so the
same code runs on a laptop session and on a large cluster.

Sub-packages:

* ``functions``  -- Column expressions (calendar parts, display rules).
* ``sources``    -- declared schemas, table readers, feed parsers, writers.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- jobs that read a folder of tables and compose operators.
* ``streaming``  -- Structured Streaming versions of the ingest and live views.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
