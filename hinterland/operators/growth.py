"""Grow catchments iteratively: population assigned to a hub increases its reach in the next round.

The set of hubs is fixed. Each round uses the reaches from the start of that round, and
assignments are final. Two spatial joins are run up front, regardless of the number of rounds:

* The first only aggregates population to compute each hub's *reach bound*: the reach it would
  attain with no competing hubs.
* The second builds the *frontier*: the candidate (hub, point) pairs within that bound.

Each round assigns the points now within reach and carries the remaining pairs forward. Only hubs
that gained points in one round can gain more in the next, so the frontier shrinks quickly. Dense
clusters of hubs would produce too many pairs, so nearby points are excluded from the frontier and
assigned by a best-hub search in each round, until no dense cells of candidate hubs remain.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import ColumnOrName, alias_columns
from hinterland.functions.reach import growth_pct, reach_km
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators import grid
from hinterland.operators.assignment import attach_hub_columns
from hinterland.operators.crowding import crowded_cells
from hinterland.operators.grid import CELL, POINT, SITE, TOLERANCE_KM
from hinterland.operators.hub_search import HubSearch
from hinterland.operators.joins import join_lookup, with_group_aggregates
from hinterland.operators.spatial import (
    as_sites,
    find_candidate_pairs,
    find_pairs_within_radius,
    replicate_sites_to_cells,
)
from hinterland.runtime import Measured, materialize, union_all

# Number of concentric distance rings used to bucket population when computing a reach bound.
REACH_BOUND_RINGS = 32

_PAIR_COLUMNS = ("geonameid", "population", "metro_id", "distance_km")
_ASSIGNMENT_COLUMNS = (*_PAIR_COLUMNS, "impact", "iteration_captured")


class Rules(NamedTuple):
    """Model parameters that can vary by group within a run, as column expressions."""

    threshold: Column
    min_km: Column
    max_km: Column
    max_rounds: Column

    @classmethod
    def of(cls, model: CatchmentModel) -> "Rules":
        """Create rules that apply the model's parameters to every group."""
        return cls(*(F.lit(getattr(model, name)) for name in cls._fields))


@dataclass(frozen=True)
class Catchments:
    """The state of a growth run after ``round_no`` rounds.

    Attributes:
        model: Provides the saturation, the decay and the maximum reach across all groups.
        rules: The remaining parameters, which can vary by group.
        by: Grouping columns, such as country or scenario. Groups grow independently.
        points: The input points.
        seeds: The input hubs.
        rounds: The output pairs of each round, in order. A pair with a non-null ``impact`` is an
            assignment, and ``hub_pop`` is the hub's weight at the start of that round.
        weights: The updated ``hub_pop`` of each ``metro_id`` that gained points in the last round.
        productive_rounds: The last round that assigned any point, or 0.
        finished: Whether every group has converged (a round assigned nothing) or hit its round limit.
        reachable: Optional subset of the points that includes every point a hub could ever reach.
    """

    model: CatchmentModel
    rules: Rules
    by: tuple[str, ...]
    points: DataFrame
    seeds: Measured
    rounds: tuple[DataFrame, ...] = ()
    weights: DataFrame | None = None
    round_no: int = 0
    productive_rounds: int = 0
    finished: bool = False
    reachable: DataFrame | None = None

    def reach(self, weight: ColumnOrName) -> Column:
        """Return the reach in km for ``weight``, using the rules of the row's group."""
        return reach_km(
            weight, self.rules.min_km, self.rules.max_km, self.model.saturation
        )

    @property
    def assignments(self) -> DataFrame:
        """The id, population, hub, distance, score and assignment round of each assigned point."""
        return select_winning_pairs(self.rounds).select(*self.by, *_ASSIGNMENT_COLUMNS)

    @property
    def standings(self) -> DataFrame:
        """The :attr:`hubs` plus ``last_win``: the last round in which each gained a point, or 0."""
        agg_exprs = (
            "count(*) AS added_towns",
            "sum(population) AS added_pop",
            "max(iteration_captured) AS last_win",
            "max_by(hub_pop, iteration_captured) AS last_start_pop",
        )
        per_hub = select_winning_pairs(self.rounds).groupBy(
            *self.by, F.expr("metro_id AS geonameid")
        )
        gains = self.seeds.derive(per_hub.agg(*map(F.expr, agg_exprs)))

        added_pop = F.expr("coalesce(added_pop, 0)")
        current_pop = F.col("population") + added_pop
        pop_at_round_limit = F.when(
            F.col("last_win") == self.rules.max_rounds, F.col("last_start_pop")
        )
        measures = alias_columns(
            added_towns=F.expr("coalesce(added_towns, 0)"),
            added_pop=added_pop,
            current_pop=current_pop,
            growth_pct=growth_pct(added_pop, "population"),
            radius_km=self.reach(pop_at_round_limit.otherwise(current_pop)),
            last_win=F.expr("coalesce(last_win, 0)"),
        )
        hubs_with_gains = self.seeds.frame.join(
            gains.join_side, [*self.by, "geonameid"], "left"
        )
        return hubs_with_gains.select(*self.seeds.frame.columns, *measures)

    @property
    def hubs(self) -> DataFrame:
        """The hubs with growth metrics. Once finished, ``radius_km`` is the last round's radius."""
        return self.standings.drop("last_win")


def grow_catchments(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL, by: Sequence[str] = ()
) -> Catchments:
    """Grow catchments until a round assigns no points or ``model.max_rounds`` is reached.

    ``places`` must have a unique ``geonameid``, a ``population`` and coordinates. It is scanned
    three times, so materialize it first if it is expensive to compute. Points are only assigned to
    hubs with the same values in the ``by`` columns, which must not be null.
    """
    return run_remaining_rounds(start(places, model, by))


def start(
    places: DataFrame,
    model: CatchmentModel,
    by: Sequence[str] = (),
    rules: Rules | None = None,
) -> Catchments:
    """Split places into hubs and points for a new run. ``rules`` defaults to the model's values."""
    rules = rules or Rules.of(model)
    is_hub = F.col("population") >= rules.threshold
    seeds = materialize(places.filter(is_hub))
    return Catchments(model, rules, tuple(by), places.filter(~is_hub), seeds)


def advance(state: Catchments) -> Iterator[Catchments]:
    """Yield the state after each remaining round until the run finishes."""
    if state.finished:
        return
    points = _get_unassigned_points(state)
    hubs = _get_candidate_hubs(state)
    sparse_hubs = hubs
    sparse_points = points
    dense_points = None
    if dense_cells := _find_dense_cells(hubs, state):
        sparse_hubs, sparse_points, dense_points = _split_by_cell_density(
            points, hubs, dense_cells, state
        )
    reach_bounds = sparse_hubs.derive(_compute_reach_bounds(points, sparse_hubs, state))
    frontier = _build_candidate_pairs(sparse_points, reach_bounds, state)
    is_large = True

    while True:
        pair_dfs = [_select_best_pairs(frontier, state)]
        if dense_points:
            pair_dfs.append(_search_winners(dense_points.frame, hubs, state))
        state, round_pairs = _finalize_round(pair_dfs, state, is_large)
        yield state
        if state.finished:
            return
        frontier = _build_next_frontier(round_pairs, state)
        is_large = not round_pairs.fits_task
        if dense_points:
            assigned = select_winning_pairs([round_pairs.frame])
            hubs = _get_candidate_hubs(state)
            dense_points = materialize(
                dense_points.frame.join(assigned, [*state.by, "geonameid"], "left_anti")
            )
            if not (dense_points.rows and _find_dense_cells(hubs, state)):
                new_pairs = _build_candidate_pairs(
                    dense_points.frame, _as_max_reach_sites(hubs, state), state
                )
                frontier = frontier.unionByName(new_pairs)
                dense_points = None


def run_remaining_rounds(state: Catchments) -> Catchments:
    """Run all remaining rounds and return the final state."""
    return state if state.finished else deque(advance(state), maxlen=1)[0]


def select_winning_pairs(rounds: Sequence[DataFrame]) -> DataFrame:
    """Union the given :attr:`Catchments.rounds` and keep only the pairs that are assignments."""
    return union_all(rounds).filter("impact IS NOT NULL")


def _get_unassigned_points(state: Catchments) -> DataFrame:
    point_keys = [*state.by, "geonameid"]
    points = state.reachable
    if points is None:
        points = state.points.select(*point_keys, "population", "latitude", "longitude")
    return (
        points.join(state.assignments, point_keys, "left_anti")
        if state.rounds
        else points
    )


def _get_candidate_hubs(state: Catchments) -> Measured:
    """Return the hubs that can gain points in the next round, with coordinates and ``hub_pop``."""
    hub_keys = [*state.by, "geonameid"]
    seeds = state.seeds
    hubs = seeds.frame.select(
        *hub_keys, "latitude", "longitude", *alias_columns(hub_pop="population")
    )
    if state.weights is None:
        return seeds.derive(hubs)
    weights = seeds.derive(state.weights.withColumnRenamed("metro_id", "geonameid"))
    active_hubs = hubs.filter(state.rules.max_rounds > state.round_no).drop("hub_pop")
    return materialize(active_hubs.join(weights.join_side, hub_keys))


def _find_dense_cells(hubs: Measured, state: Catchments) -> Measured | None:
    """Find the cells with too many hubs to pair each of them with every nearby point."""
    hubs_with_cell = hubs.derive(grid.with_cell(hubs.frame, 2 * state.rules.max_km))
    return crowded_cells(hubs_with_cell, [*state.by, CELL], overflow=1)


def _split_by_cell_density(
    points: DataFrame, hubs: Measured, crowded: Measured, state: Catchments
) -> tuple[Measured, DataFrame, Measured]:
    """Return the hubs outside dense cells, the points only they can reach, and the other points."""
    cell_keys = [*state.by, CELL]
    max_km = state.rules.max_km

    def split_by_cells(df: DataFrame, cells: Measured) -> Iterator[DataFrame]:
        for how in ("left_semi", "left_anti"):
            yield join_lookup(df, cells, cell_keys, how).drop(CELL)

    dense_hubs, sparse_hubs = split_by_cells(
        grid.with_cell(hubs.frame, 2 * max_km), crowded
    )
    covered_cells = materialize(
        grid.explode_covering_cells(dense_hubs, POINT, max_km, max_km)
        .select(*cell_keys)
        .distinct()
    )
    dense_points, sparse_points = split_by_cells(
        grid.with_cell(points, max_km), covered_cells
    )
    return (
        hubs.derive(sparse_hubs.drop(*POINT)),
        sparse_points,
        materialize(dense_points.drop(*POINT)),
    )


def _search_winners(points: DataFrame, hubs: Measured, state: Catchments) -> DataFrame:
    hubs_with_radius = hubs.derive(
        hubs.frame.withColumn("radius_km", state.reach("hub_pop"))
    )
    winners = HubSearch(hubs_with_radius, state.model, state.by).winners(points)
    with_hub_pop = attach_hub_columns(winners, hubs, state.by, hub_pop="hub_pop")
    return with_hub_pop.withColumn("iteration_captured", F.lit(state.round_no + 1))


def _build_candidate_pairs(
    points: DataFrame, sites: Measured, state: Catchments
) -> DataFrame:
    """Pair each point with every hub that could ever reach it, as input to the next round."""
    pairs = find_pairs_within_radius(points, sites, state.rules.max_km, state.by)
    return pairs.withColumnRenamed("site_id", "metro_id").select(
        *state.by,
        *_PAIR_COLUMNS,
        "hub_pop",
        F.lit(state.round_no + 1).alias("iteration_captured"),
    )


def _as_max_reach_sites(hubs: Measured, state: Catchments) -> Measured:
    return hubs.derive(as_sites(hubs.frame, state.rules.max_km, *state.by, "hub_pop"))


def _compute_reach_bounds(
    points: DataFrame, hubs: Measured, state: Catchments
) -> DataFrame:
    """Return the hubs as sites whose ``radius_km`` is an upper bound on their reach.

    Population is accumulated ring by ring in order of distance, stopping at the first ring whose
    nearest point is still out of reach given the population accumulated so far.
    """
    by = state.by
    max_km = state.rules.max_km
    sites = _as_max_reach_sites(hubs, state)
    site_cols = [name for name in sites.frame.columns if name != "radius_km"]
    rings = (
        find_candidate_pairs(
            points, replicate_sites_to_cells(sites, max_km), max_km, by
        )
        .withColumn("km", grid.chord_km(POINT, SITE) - TOLERANCE_KM)
        .groupBy(*site_cols, F.floor(F.col("km") / max_km * REACH_BOUND_RINGS))
        .agg(F.expr("min(km) AS km"), F.expr("sum(greatest(population, 0)) AS people"))
    )

    distance_window = Window.partitionBy(*by, "site_id").orderBy("km")
    cumulative = rings.withColumn(
        "weight", F.col("hub_pop") + F.sum("people").over(distance_window)
    )
    weight_before_ring = F.col("weight") - F.col("people")
    weight_at_cutoff = F.min(
        F.when(F.col("km") > state.reach(weight_before_ring), weight_before_ring)
    )
    reach_bound = state.reach(F.coalesce(weight_at_cutoff, F.max("weight")))
    return cumulative.groupBy(*site_cols).agg(reach_bound.alias("radius_km"))


def _select_best_pairs(frontier: DataFrame, state: Catchments) -> DataFrame:
    """Keep the best pair of each point in reach. Other points keep all pairs, which tie in rank."""
    reach = state.reach("hub_pop")
    impact = F.when(F.col("distance_km") <= reach, state.model.score(reach=reach))
    sort_order = F.desc("impact"), F.expr("if(impact IS NULL, NULL, metro_id)")
    rank = F.rank().over(
        Window.partitionBy(*state.by, "geonameid").orderBy(*sort_order)
    )
    return (
        frontier.withColumn("impact", impact)
        .withColumn("rank", rank)
        .filter("rank = 1")
    )


def _build_next_frontier(round_pairs: Measured, state: Catchments) -> DataFrame:
    """Build the next frontier from the unassigned pairs of hubs that gained points this round."""
    gain = F.expr("sum(if(impact IS NULL, NULL, population))")
    is_candidate = F.expr("impact IS NULL AND gain IS NOT NULL") & _has_another_round(
        state
    )
    next_round_exprs = (
        "hub_pop + gain AS hub_pop",
        "iteration_captured + 1 AS iteration_captured",
    )
    pairs_with_gain = with_group_aggregates(
        round_pairs, [*state.by, "metro_id"], gain=gain
    )
    return pairs_with_gain.filter(is_candidate).selectExpr(
        *state.by, *_PAIR_COLUMNS, *next_round_exprs
    )


def _has_another_round(state: Catchments) -> Column:
    return F.col("iteration_captured") < state.rules.max_rounds


def _finalize_round(
    pair_dfs: Sequence[DataFrame], state: Catchments, is_large: bool
) -> tuple[Catchments, Measured]:
    """Materialize a round's pairs and update the state, observing stop metrics in the same pass."""
    round_pairs = materialize(
        union_all(
            pairs.selectExpr(*state.by, *_ASSIGNMENT_COLUMNS, "hub_pop")
            for pairs in pair_dfs
        ),
        columnar=is_large,
        won=F.count("impact"),
        growing=F.count(F.when(_has_another_round(state), F.col("impact"))),
    )
    per_hub = select_winning_pairs([round_pairs.frame]).groupBy(*state.by, "metro_id")
    round_no = state.round_no + 1
    return (
        replace(
            state,
            rounds=(*state.rounds, round_pairs.frame),
            weights=per_hub.agg(F.expr("max(hub_pop) + sum(population) AS hub_pop")),
            round_no=round_no,
            productive_rounds=(
                round_no if round_pairs.metrics["won"] else state.productive_rounds
            ),
            finished=not round_pairs.metrics["growing"],
        ),
        round_pairs,
    )
