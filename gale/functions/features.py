"""Target and feature expressions of the gold table."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine model features, in contract order.
FEATURES = [
    "temperature_2m", "wind_speed_100m", "wind_direction_100m", "wind_temp_ratio",
    "hour_sin", "hour_cos", "month_sin", "month_cos", "wind_speed_roll_mean_3h",
]

GOLD_COLUMNS = [
    "area_code", "ts", "temperature_2m", "wind_speed_100m", "wind_direction_100m", "wind_generation_mw",
    "capacity_mw", "target_fc", "wind_temp_ratio", "hour_sin", "hour_cos", "month_sin", "month_cos",
    "wind_speed_roll_mean_3h",
]

# Numeric gold columns used by the exploratory statistics, in table order.
NUMERIC_GOLD = GOLD_COLUMNS[2:]

TWO_PI = 2 * math.pi


def clip01(c: Column) -> Column:
    """Clip to [0, 1] while keeping NULL (``least``/``greatest`` would turn NULL into 0)."""
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double")).otherwise(F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def capacity_factor(generation: str = "wind_generation_mw", capacity: str = "capacity_mw") -> Column:
    """``clip(generation / capacity, 0, 1)``; NULL without truth or capacity."""
    return clip01(F.try_divide(F.col(generation), F.col(capacity)))


def wind_temp_ratio(speed: str = "wind_speed_100m", temp: str = "temperature_2m", offset: float = 0.1) -> Column:
    """``speed / (temperature + offset)``, NULL when the divisor is 0."""
    return F.try_divide(F.col(speed), F.col(temp) + F.lit(offset))


def cyclic(ts: str = "ts") -> dict[str, Column]:
    """sin and cos of the UTC hour of day and of the UTC month (1-12)."""
    h = F.lit(TWO_PI) * F.hour(F.col(ts)) / F.lit(24.0)
    m = F.lit(TWO_PI) * F.month(F.col(ts)) / F.lit(12.0)
    return {"hour_sin": F.sin(h), "hour_cos": F.cos(h), "month_sin": F.sin(m), "month_cos": F.cos(m)}
