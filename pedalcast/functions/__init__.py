"""Column expressions: calendar parts, weather conditions and display rules."""

from pedalcast.functions.calendar import (
    cyclic_hour,
    days_before,
    epoch_seconds_to_ts,
    hour_bucket,
    hour_of_day,
    hours_after,
    iso_utc,
    time_grid,
    ts,
    utc_date,
    weekday_index,
    weekday_name,
)
from pedalcast.functions.conditions import greatest_condition, is_rain, mentions_rain

__all__ = [
    "cyclic_hour",
    "days_before",
    "epoch_seconds_to_ts",
    "greatest_condition",
    "hour_bucket",
    "hour_of_day",
    "hours_after",
    "is_rain",
    "iso_utc",
    "mentions_rain",
    "time_grid",
    "ts",
    "utc_date",
    "weekday_index",
    "weekday_name",
]
