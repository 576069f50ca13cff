"""Reading the research extract from CSV.

The extract is a merged station and weather file with a header row.  It is
read with the declared schema (no inference pass over the data), so
malformed numbers become NULL and every column has a fixed type; times stay
text and are parsed by the cleaning step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcast.sources.schemas import RESEARCH_READINGS


def read_research_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read research CSV files (a file, folder or glob) with the research schema."""
    return (
        spark.read.schema(RESEARCH_READINGS)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select(*RESEARCH_READINGS.fieldNames())
    )
