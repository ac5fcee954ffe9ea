"""The fleet's driving model: speed limit, trip pauses, distance and fuel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from haulmetry.functions.columns import ColumnOrName, as_column
from haulmetry.functions.numeric import interpolate
from haulmetry.functions.times import HOUR, MINUTE

SPEED_LIMIT_KMH = 80.0
SPEED_FACTOR = 1.2
TANK_LITRES = 600.0
TRIP_PAUSE_SECONDS = 30 * MINUTE

# (speed in km/h, litres per km): consumption is interpolated linearly between these points and clamped outside them.
FUEL_CURVE = ((80.0, 0.01), (200.0, 0.1))


def is_speeding(
    speed: ColumnOrName = "engine_speed", limit: float = SPEED_LIMIT_KMH
) -> Column:
    """Return true where ``speed`` exceeds ``limit``. NaN counts as speeding, since Spark orders it above every number."""
    return as_column(speed) > limit


def step_distance(
    speed: ColumnOrName = "engine_speed", seconds: ColumnOrName = "time_elapsed"
) -> Column:
    """Return the distance in kilometres covered at ``speed`` km/h in ``seconds``."""
    return as_column(seconds) / HOUR * as_column(speed)


def fuel_rate(
    speed: ColumnOrName = "engine_speed",
    curve: Sequence[tuple[float, float]] = FUEL_CURVE,
) -> Column:
    """Return the fuel consumption in litres per kilometre at ``speed`` km/h."""
    return interpolate(speed, curve)
