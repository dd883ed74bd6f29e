"""Parameters of the catchment model."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hinterland.functions.columns import ColumnOrName
from hinterland.functions.reach import (
    DECAY_RATE,
    MAX_REACH_KM,
    MIN_REACH_KM,
    SATURATION_WEIGHT,
    decay_score,
    reach_km,
)


@dataclass(frozen=True)
class CatchmentModel:
    """Configuration for hub selection, catchment radius and iterative growth.

    Attributes:
        threshold: Minimum population of a hub. Smaller places are points.
        min_km: Radius of a hub with zero population.
        max_km: Upper bound that the radius approaches as population grows.
        max_rounds: Maximum number of growth rounds.
        saturation: Population at which the radius is 63% of the way from ``min_km`` to ``max_km``.
        decay: Rate at which the score decays between a hub and the edge of its radius.
    """

    threshold: int = 200_000
    min_km: float = MIN_REACH_KM
    max_km: float = MAX_REACH_KM
    max_rounds: int = 19
    saturation: float = SATURATION_WEIGHT
    decay: float = DECAY_RATE

    def __post_init__(self) -> None:
        if not 0 < self.min_km <= self.max_km < math.inf:
            raise ValueError(
                f"need 0 < min_km <= max_km, got {self.min_km} and {self.max_km}"
            )
        for name in ("max_rounds", "saturation", "decay"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")

    def is_hub(self, population_col: str = "population") -> Column:
        """Return true for hubs, false for points, and null where the population is null."""
        return F.col(population_col) >= self.threshold

    def reach(self, weight: ColumnOrName = "population") -> Column:
        return reach_km(weight, self.min_km, self.max_km, self.saturation)

    def score(
        self, distance: ColumnOrName = "distance_km", reach: ColumnOrName = "radius_km"
    ) -> Column:
        return decay_score(distance, reach, self.decay)


DEFAULT_MODEL = CatchmentModel()
