"""Weather condition expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive Unicode collation: 'Snow' > 'rain' > 'Clouds'.
CONDITION_COLLATION = "UNICODE_CI_AI"


def greatest_condition(condition: Column) -> Column:
    """Aggregate: the greatest condition ignoring case and accents, in an original spelling.

    ``max`` over the plain string would rank lower case above upper case,
    and ``max`` over the collated string would leak the collation into the
    result type, so the original value is picked by its collated key.
    """
    return F.max_by(condition, F.collate(condition, CONDITION_COLLATION))


def is_rain(condition: Column) -> Column:
    """Model flag: 1 when the condition is exactly 'rain' in any case, else 0 (NULL too)."""
    return F.when(F.lower(condition) == F.lit("rain"), F.lit(1)).otherwise(F.lit(0))


def mentions_rain(condition: Column) -> Column:
    """Banner test: the condition contains 'rain' in any case ('Drizzle' does not)."""
    return F.coalesce(F.lower(condition).contains("rain"), F.lit(False))
