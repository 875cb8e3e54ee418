"""Average speed, speed class and the clear-or-congested verdict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASS_WIDTH = 10  # km/h per speed class
TOP_CLASS = 10  # 100 km/h and faster
CLEAR_FROM = 4  # classes 4..10 are clear, 0..3 congested


def average_speed(speed_sum: Column, vehicle_count: Column) -> Column:
    """sum / count in 32-bit float, widened to double (100/3 gives 33.33333206176758)."""
    return (speed_sum.cast("float") / vehicle_count.cast("float")).cast("float").cast("double")


def speed_class(avg_speed: Column, width: int = CLASS_WIDTH, top: int = TOP_CLASS) -> Column:
    """min(top, floor(avg / width)): 0 is jammed, 10 is 100 km/h or faster."""
    return F.least(F.lit(top), F.floor(avg_speed / F.lit(float(width))).cast("int"))


def is_clear(cls: Column, threshold: int = CLEAR_FROM) -> Column:
    return cls >= F.lit(threshold)


def with_congestion(df: DataFrame, speed_sum: str = "speed_sum", vehicle_count: str = "vehicle_count") -> DataFrame:
    """Add avg_speed, speed_class and is_clear to rows holding a speed sum and a count."""
    avg = average_speed(F.col(speed_sum), F.col(vehicle_count))
    return (
        df.withColumn("avg_speed", avg)
        .withColumn("speed_class", speed_class(F.col("avg_speed")))
        .withColumn("is_clear", is_clear(F.col("speed_class")))
    )
