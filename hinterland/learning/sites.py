"""Place free-standing hub sites near the people they serve: weighted k-means on the sphere."""

import itertools
import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import named, precedence
from hinterland.functions.geo import direction_of, is_located, unit_vector
from hinterland.runtime import materialize, small_frame

log = logging.getLogger(__name__)

AXES = ("x", "y", "z")
RUNNERS_PER_SITE = 16
# Positions within this squared distance in Earth radii, under a millimetre, are one position.
_SAME_POSITION = 1e-20


@dataclass(frozen=True)
class _Partition:
    """Sites and, row by row, what the places nearest to each one add up to."""

    sites: np.ndarray
    counts: np.ndarray
    populations: np.ndarray
    pulls: np.ndarray
    cost: float


def learn_hub_sites(
    places: DataFrame, count: int = 20, tolerance: float = 0.002, seed: int = 0
) -> DataFrame:
    """Find ``count`` sites with a low sum of population times squared distance to the nearest.

    Lloyd's algorithm runs over all places until another step would save less than the share
    ``tolerance``. It starts from the better of a k-means++ seeding over all places and the most
    populous ones, so the result is never worse than simply using the largest cities.
    """
    located = places.filter((F.col("population") > 0) & is_located())
    position = named(**dict(zip(AXES, unit_vector())))
    vectors = materialize(located.select("geonameid", "population", *position))

    rows = []
    if vectors.rows:
        largest = vectors.frame.orderBy(precedence().desc()).select(*AXES).take(count)
        seeds = _seed_sites(vectors.frame, count, seed)
        starts = (
            _partition(vectors.frame, np.array(s[: len(seeds)]))
            for s in (seeds, largest)
        )
        best = _refine(
            vectors.frame, min(starts, key=lambda start: start.cost), tolerance
        )
        log.info("Placed %d sites at a cost of %.6g", len(best.sites), best.cost)
        totals = zip(
            best.sites.tolist(), best.counts.tolist(), best.populations.tolist()
        )
        rows = [
            (no, *site, n, people) for no, (site, n, people) in enumerate(totals, 1)
        ]

    schema = (
        "site_no int, x double, y double, z double, place_count long, population long"
    )
    latitude, longitude = direction_of(*AXES)
    return small_frame(places.sparkSession, rows, schema).select(
        "site_no",
        *named(latitude=latitude, longitude=longitude),
        "place_count",
        "population",
    )


def _refine(vectors: DataFrame, current: _Partition, tolerance: float) -> _Partition:
    """Every step lowers the cost: an idle site moves to the worst served place, others to means."""
    negligible = current.populations.sum() * _SAME_POSITION
    while True:
        if not current.counts.all():
            sites = current.sites.copy()
            worst = _with_nearest(vectors, sites).orderBy(F.desc("cost"), "geonameid")
            sites[current.counts.argmin()] = worst.select(*AXES).first()
        else:
            strength = np.linalg.norm(current.pulls, axis=1, keepdims=True)
            sites = np.divide(
                current.pulls, strength, out=current.sites.copy(), where=strength > 0
            )
            saving = (strength * (sites - current.sites) ** 2).sum()
            if saving <= tolerance * current.cost + negligible:
                return current
        current = _partition(vectors, sites)


def _with_nearest(vectors: DataFrame, sites: np.ndarray) -> DataFrame:
    """Add the index of each place's nearest ``site``, and the place's ``cost``."""
    squares = (
        " + ".join(f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(AXES, site))
        for site in sites.tolist()
    )
    return vectors.selectExpr(
        "*", f"array({', '.join(squares)}) AS squares"
    ).selectExpr(
        *vectors.columns,
        "array_position(squares, array_min(squares)) - 1 AS site",
        "population * array_min(squares) AS cost",
    )


def _partition(vectors: DataFrame, sites: np.ndarray) -> _Partition:
    pull = F.array(*(F.sum(F.col("population") * F.col(axis)) for axis in AXES))
    totals = named(
        places=F.count("*"), people=F.sum("population"), pull=pull, cost=F.sum("cost")
    )
    counts, populations = np.zeros((2, len(sites)), dtype=np.int64)
    pulls, cost = np.zeros_like(sites), 0.0
    for row in _with_nearest(vectors, sites).groupBy("site").agg(*totals).collect():
        counts[row.site], populations[row.site], pulls[row.site] = (
            row.places,
            row.people,
            row.pull,
        )
        cost += row.cost
    return _Partition(sites, counts, populations, pulls, cost)


def _seed_sites(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """Draw each site from all places in proportion to their cost (Arthur and Vassilvitskii, 2007).

    All places run a race with exponential waiting times, and a pass fetches those that lead it.
    """
    sites = []
    for draw in itertools.count():
        # Before the first site, every place counts as a whole diameter away.
        costed = vectors.withColumn("cost", F.col("population") * 4.0)
        if sites:
            costed = _with_nearest(vectors, np.array(sites))
        square = F.col("cost") / F.col("population")
        luck = (
            F.pmod(F.xxhash64(F.lit(seed), F.lit(draw), "geonameid"), F.lit(2**53)) + 1
        ) / 2**53
        wait = (-F.log(luck) / F.col("cost")).alias("wait")
        race = (
            costed.filter(square > _SAME_POSITION)
            .select(*AXES, square, wait)
            .orderBy("wait")
        )
        if leaders := race.take(RUNNERS_PER_SITE * count):
            sites += itertools.islice(_finishers(np.array(leaders)), count - len(sites))
        if len(sites) == count or not leaders:
            return np.array(sites)


def _finishers(leaders: np.ndarray) -> Iterator[np.ndarray]:
    """The positions that finish in turn, for as long as no place outside the leaders could.

    Each finisher lowers the cost of those near it, which stretches the rest of their wait.
    """
    positions, (squares, waits) = leaders[:, : len(AXES)], leaders[:, len(AXES) :].T
    horizon = waits.max()
    while (now := waits.min(initial=np.inf)) <= horizon:
        yield (finisher := positions[waits.argmin()])
        lowered = np.minimum(squares, ((positions - finisher) ** 2).sum(axis=1))
        runs_on = lowered > _SAME_POSITION
        waits = now + (waits - now)[runs_on] * squares[runs_on] / lowered[runs_on]
        positions = positions[runs_on]
        squares = lowered[runs_on]
