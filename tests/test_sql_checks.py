"""Every query with a SQL statement of its result must match DuckDB on the same tables."""

from __future__ import annotations

import pytest

from pedalcast.operators.history import empty_full_spells
from pedalcast.plans import history, model
from tests.conftest import assert_frames_match, duck_query


def test_retention_report_matches_sql(spark, small):
    actual = history.retention_sweep(spark, small).toPandas()
    expected = duck_query(small, history.RETENTION_SWEEP_SQL)
    expected["day"] = expected["day"].dt.date
    assert_frames_match(actual, expected)


@pytest.mark.parametrize("hours", [1, 1000])
def test_spells_do_not_depend_on_the_blocks(spark, odd, hours):
    readings = spark.read.parquet(f"{odd}/station_readings.parquet")
    actual = empty_full_spells(readings, block_hours=hours).toPandas()
    expected = duck_query(odd, history.EMPTY_FULL_SPELLS_SQL)
    assert_frames_match(actual[expected.columns], expected)
