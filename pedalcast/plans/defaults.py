"""Default parameters of the jobs.

``AS_OF`` is the analysis time the jobs use when none is given: the end of
the stored history window (UTC).  Production runs pass the time of the
run; no job reads the clock.
"""

AS_OF = "2026-02-23 00:00:00"
# Jobs over all landed responses run when the last of them is in.
CYCLE_AS_OF = "2026-02-23 18:00:00"
UPKEEP_AS_OF = "2026-02-24 18:00:00"
LOOKBACK_DAYS = 7
MIN_ROWS = 5000
MAX_AGE_HOURS = 48
ALPHA = 1.0
FORECAST_HOURS = 24
STEP_MINUTES = 5
WEATHER_WINDOW_HOURS = 72
WEATHER_HORIZON = 72
LOCATION_PREFIX = "metro"
# Retention in days per date-partitioned table.
RETENTION_DAYS = {"station_readings": 7, "weather_observations": 7, "weather_forecasts": 3}
CHANGE_T1 = "2026-02-22 12:00:00"
CHANGE_T2 = "2026-02-22 18:00:00"
BACKTEST_ORIGIN = "2026-02-22 00:00:00"
PROFILE_STREAM_START = "2026-02-16 00:00:00"
RESEARCH_CUTOFF = "2024-12-25 00:00:00"
