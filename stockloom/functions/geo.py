"""Column expressions for great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371


def position() -> Column:
    """Convert the `latitude` and `longitude` columns from degrees to a struct of radians for use with `distance`."""
    return struct(
        radians("latitude").alias("north"), radians("longitude").alias("east")
    )


def distance(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance between two positions in hundredths of a kilometre, rounded half up."""

    def haversine(axis: str) -> Column:
        return F.pow(sin((destination[axis] - origin[axis]) / 2), 2)

    squared_half_chord = haversine("north") + cos(origin["north"]) * cos(
        destination["north"]
    ) * haversine("east")
    clamped = least(greatest(squared_half_chord, lit(0.0)), lit(1.0))
    return floor(2 * EARTH_RADIUS_KM * 100 * asin(sqrt(clamped)) + 0.5)


def to_kilometres(hundredths: Column) -> Column:
    """Convert hundredths of a kilometre to kilometres with two decimal places."""
    return (hundredths.cast("decimal(10,0)") / 100).cast("decimal(10,2)")
