"""Expressions for a hub's reach (catchment radius) and the distance-decay score within it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hinterland.functions.columns import ColumnOrName, as_column

# Model calibration: reach bounds, saturation population, and score decay rate.
MIN_REACH_KM = 10.0
MAX_REACH_KM = 90.0
SATURATION_WEIGHT = 1_443_000.0
DECAY_RATE = 1.4


def reach_km(
    weight: ColumnOrName,
    min_km: ColumnOrName | float = MIN_REACH_KM,
    max_km: ColumnOrName | float = MAX_REACH_KM,
    saturation: float = SATURATION_WEIGHT,
) -> Column:
    """Return a radius that starts at ``min_km`` and approaches ``max_km`` as the weight grows."""
    min_reach = as_column(min_km)
    max_reach = as_column(max_km)
    return min_reach + (max_reach - min_reach) * (
        1 - F.exp(as_column(weight) / -saturation)
    )


def decay_score(
    distance: ColumnOrName, reach: ColumnOrName, decay: float = DECAY_RATE
) -> Column:
    """Return a score that decays from 1 at the hub; 0 if the distance is null or beyond reach."""
    distance = as_column(distance)
    reach = as_column(reach)
    return F.when(
        distance <= reach, F.exp(F.try_divide(distance * -decay, reach))
    ).otherwise(0.0)


def growth_pct(added: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``added`` as a percentage of ``base``, or null if ``base`` is 0."""
    return F.try_divide(as_column(added) * 100.0, as_column(base))
