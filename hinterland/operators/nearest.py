"""Exact best-site and nearest-site search whose cost per point barely grows with density.

A plain radius join compares a point with every site around it, which is quadratic in a dense
city. Here a point is joined only to the sites of sparse cells. Dense cells are subdivided, and a
subcell is searched only if it could beat the best sites found so far. For large point sets,
candidates are pruned during the cell join, so discarded pairs are never sorted or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import with_pushdown_barrier
from hinterland.functions.geo import ANTIPODAL_DISTANCE_KM, chord_to_arc_km, is_located
from hinterland.operators import grid
from hinterland.operators.crowding import SUBCELL, MAX_OVERFLOW_FACTOR, Level
from hinterland.operators.grid import CELL, POINT, SITE, TOLERANCE_KM
from hinterland.operators.joins import (
    MIN_SIZE_RATIO,
    DENSE_CELL_FAN_OUT,
    join_cells,
    salt_hot_keys,
)
from hinterland.operators.spatial import (
    find_candidate_pairs,
    distance_to_site,
    replicate_sites_to_cells,
)
from hinterland.runtime import (
    ROWS_PER_TASK,
    Measured,
    as_dataframe,
    materialize,
    ensure_measured,
    union_all,
)

WIDENING_FACTOR = 4
# With cells over two radii wide, a point's search radius overlaps at most two cells per axis.
RADII_PER_CELL = 3.0
CELLS_PER_POINT = 8


@dataclass(frozen=True)
class SiteRanking:
    """Eligibility and ranking rules for a point's candidate sites. Defaults to nearest first.

    Attributes:
        cost: Lower is better. Must increase with the ratio of ``distance_km`` to ``limit``.
        limit: Maximum distance allowed, at most the site's ``radius_km``.
        eligible: Whether the site may be matched to the point.
        strength: Depends only on the site. Neither ``limit`` nor ``eligible`` may get worse as it
            increases, so that a cell's strongest site bounds the best result in that cell.
    """

    cost: Column = field(default_factory=lambda: F.col("distance_km"))
    limit: Column = field(default_factory=lambda: F.col("radius_km"))
    eligible: Column = field(default_factory=lambda: F.lit(True))
    strength: Column = field(default_factory=lambda: F.col("radius_km"))


def find_best_sites(
    points: DataFrame | Measured,
    sites: DataFrame | Measured,
    max_km: float,
    preference: SiteRanking | None = None,
    *,
    key: str = "geonameid",
    by: Sequence[str] = (),
    k: int = 1,
    cell_km: float | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return each point's ``k`` lowest-cost sites in range, breaking ties by lowest ``site_id``.

    The result has the columns of both sides, ``distance_km``, a 1-based ``site_rank``, and
    ``sites_found``, the point's number of matches. Unmatched points are dropped, or with
    ``keep_unmatched`` get one row of rank 1 with null site columns. No radius may exceed
    ``max_km``. The ``by`` columns are additional join keys, and together with ``key`` they must
    uniquely identify a point.

    If each ``by`` group has few sites, a ``cell_km`` of many times ``max_km`` saves work, since
    a point then rarely has to search beyond its own cell.
    """
    edge_km = max(cell_km or 0.0, RADII_PER_CELL * max_km)
    level = Level.of(
        ensure_measured(sites), SITE, edge_km, by, _get_overflow_limit(points)
    )
    preference = preference or SiteRanking()
    pairs = (
        _candidates(points, level, max_km, preference, key, k)
        .drop(CELL, *POINT, *SITE)
        .withColumn("distance_km", with_pushdown_barrier(distance_to_site()))
        .filter(preference.eligible & (F.col("distance_km") <= preference.limit))
    )
    if keep_unmatched:
        pairs = pairs.unionByName(as_dataframe(points), allowMissingColumns=True)

    point_window = Window.partitionBy(*by, key)
    has_site = F.isnotnull("site_id")
    rank_window = point_window.orderBy(
        F.when(has_site, preference.cost).asc_nulls_last(), "site_id"
    )
    return (
        pairs.withColumn("site_rank", F.row_number().over(rank_window))
        .filter(f"site_rank <= {k} AND (site_id IS NOT NULL OR site_rank = 1)")
        .withColumn("sites_found", F.count("site_id").over(point_window))
    )


def find_nearest_sites(
    points: DataFrame, sites: DataFrame | Measured, k: int, first_km: float
) -> DataFrame:
    """Return the ``k`` nearest sites for each point with coordinates, ignoring site radii.

    The search radius starts at ``first_km`` and expands only for points with too few matches.
    """
    sites = ensure_measured(sites)
    pending = materialize(points.filter(is_located()))
    radius_km = float(first_km)
    completed = []
    while True:
        is_complete = F.col("sites_found") >= (
            0 if radius_km > ANTIPODAL_DISTANCE_KM else min(k, sites.rows)
        )
        needs_retry = ~is_complete & (F.col("site_rank") == 1)
        widened_sites = sites.derive(
            sites.frame.withColumn("radius_km", F.lit(radius_km))
        )
        nearest = find_best_sites(
            pending, widened_sites, radius_km, k=k, keep_unmatched=True
        )
        matches = materialize(nearest.drop("radius_km"), short=F.count_if(needs_retry))
        completed.append(matches.frame.filter(is_complete))
        if not matches.metrics["short"]:
            return union_all(completed).filter(F.isnotnull("site_id"))
        retry_points = matches.frame.filter(needs_retry).select(*points.columns)
        pending = Measured(
            retry_points, matches.metrics["short"], matches.content_bytes
        )
        radius_km *= WIDENING_FACTOR


def _get_overflow_limit(points: DataFrame | Measured) -> int:
    """Return the cell overflow factor allowed at the top grid level.

    Every site in range has to be ranked at that level, which is only cheap for small point sets.
    """
    if not isinstance(points, Measured):
        return 1
    rows_per_point = ROWS_PER_TASK.get(points.frame.sparkSession) // max(points.rows, 1)
    return min(max(rows_per_point, 1), MAX_OVERFLOW_FACTOR)


def _candidates(
    points: DataFrame | Measured,
    level: Level,
    max_km: float,
    preference: SiteRanking,
    key: str,
    k: int,
) -> DataFrame:
    """Use branch and bound to find a small superset of each point's best ``k`` pairs.

    A *probe* is a point paired with a cell that it still has to search. Its ``_bound`` is the
    largest ratio of distance to limit that can still qualify for the point's top ``k``.
    """
    sites = level.rows
    by = level.by
    cell = [*level.by, CELL]
    points = ensure_measured(points)
    if points.fits_task:
        points = points.over_all_cores(*by, key)
        if (
            level.crowded_cells is None
            and (replicated := replicate_sites_to_cells(sites, max_km)).fits_broadcast
        ):
            return find_candidate_pairs(points.frame, replicated, max_km, by)
    else:
        level = level.lenient()
    initial_points = grid.with_valid_position(points.frame).withColumn(
        "_bound", F.lit(1.0)
    )
    initial_probes = grid.explode_covering_cells(
        initial_points, POINT, max_km, level.edge_km
    )
    probes = points.derive(initial_probes, CELLS_PER_POINT)
    sparse_sites = level.sparse_rows()
    if points.fits_task or points.rows * MIN_SIZE_RATIO < sites.rows:
        join_inputs = [(probes, sparse_sites)]
    else:
        # Replicate sites to the cells they cover, so a point can compare them all in its own cell.
        own_cell_probes = points.derive(grid.with_cell(initial_points, level.edge_km))
        covering_sites = grid.explode_covering_cells(
            sparse_sites.frame, SITE, "radius_km", level.edge_km
        )
        join_inputs = [
            (own_cell_probes, sparse_sites.derive(covering_sites, CELLS_PER_POINT))
        ]
    if (
        not points.fits_task
        and level.crowded_cells
        and level.crowded_cells.fits_broadcast
    ):
        probes = probes.derive(
            initial_probes.join(level.crowded_cells.join_side, cell, "left_semi")
        )

    site_struct = F.struct(*(name for name in sites.frame.columns if name not in cell))
    strongest_site = F.max_by(site_struct, preference.strength).alias("_strongest")
    prune_colocated = partial(_prune_colocated_sites, by=by, k=k, preference=preference)
    while level.crowded_cells is not None:
        subcells, level = level.split(strongest_site, thin=prune_colocated)
        subcell_pairs = join_cells(probes, subcells, cell).select("*", "_strongest.*")
        pruned = _prune_subcells(subcell_pairs, [*by, key], k, preference).withColumn(
            CELL, F.col(SUBCELL)
        )
        probes = materialize(pruned.select(*initial_probes.columns)).over_all_cores(
            *by, key
        )
        join_inputs.append((probes, level.sparse_rows()))

    if not points.fits_task:
        return _join_candidate_sites(
            *map(_union_levels, zip(*join_inputs)), cell, k, preference
        )
    pairs = union_all(join_cells(*sides, cell) for sides in join_inputs)
    return pairs.filter(_is_within_bound(preference)).drop("_bound")


def _is_within_bound(preference: SiteRanking) -> Column:
    return (
        grid.chord_km(POINT, SITE) <= F.col("_bound") * preference.limit + TOLERANCE_KM
    )


def _ratio_upper_bound(preference: SiteRanking) -> Column:
    """Return an upper bound on the ratio of distance to limit for the row's site."""
    return chord_to_arc_km(grid.chord_km(POINT, SITE) + TOLERANCE_KM) / preference.limit


def _union_levels(levels: Sequence[Measured]) -> Measured:
    frames = (
        level.frame.withColumn("_level", F.lit(n)) for n, level in enumerate(levels)
    )
    row_counts, content_bytes = zip(
        *((level.rows, level.content_bytes) for level in levels)
    )
    return Measured(union_all(frames), sum(row_counts), sum(content_bytes))


def _join_candidate_sites(
    probes: Measured,
    sites: Measured,
    cell: Sequence[str],
    k: int,
    preference: SiteRanking,
) -> DataFrame:
    """Join each probe to only those sites in its cell that can be among its best ``k`` there.

    Both sides are shuffled once, without their position columns, and a probe scans its cell's site
    list twice in the same task. The first pass splits the list round-robin into ``k`` buckets, and
    the largest per-bucket minimum becomes the bound for the second. This needs only ``k`` values
    per probe, regardless of the list's length.
    """
    spark = probes.frame.sparkSession
    cell = [*cell, "_level"]
    num_partitions = (probes.rows + sites.rows) // (
        CELLS_PER_POINT * max(ROWS_PER_TASK.get(spark), 1)
    )
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    salted_probes, salted_sites, salt_cols = salt_hot_keys(
        probes.frame.drop(*POINT), sites, cell, DENSE_CELL_FAN_OUT
    )
    join_keys = [*cell, *salt_cols]
    salted_probes = salted_probes.repartition(num_partitions, *join_keys).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    salted_sites = salted_sites.frame.drop(*SITE).repartition(
        num_partitions, *join_keys
    )
    salted_sites = grid.with_position(salted_sites, SITE, "site_lat", "site_lon")
    site_struct = F.struct(
        *(name for name in salted_sites.columns if name not in join_keys)
    )
    site_lists = (
        salted_sites.groupBy(*join_keys)
        .agg(F.collect_list(site_struct).alias("_sites"))
        .hint("shuffle_hash")
    )

    def scan_site_lists(df: DataFrame) -> DataFrame:
        return (
            grid.with_position(df.join(site_lists, join_keys))
            .select(*df.columns, *POINT, F.posexplode("_sites").alias("_slot", "_site"))
            .select(*df.columns, *POINT, "_slot", "_site.*")
            .filter(_is_within_bound(preference) & preference.eligible)
        )

    bucket_filters = (
        (F.col("_slot") % k == bucket) & (preference.limit > 0) for bucket in range(k)
    )
    bucket_bounds = (
        F.least("_bound", F.min(F.when(in_bucket, _ratio_upper_bound(preference))))
        for in_bucket in bucket_filters
    )
    bounded_probes = (
        scan_site_lists(salted_probes)
        .groupBy(*salted_probes.columns)
        .agg(F.array_max(F.array(*bucket_bounds)).alias("_tighter"))
        .withColumn("_bound", F.col("_tighter"))
    )
    return scan_site_lists(bounded_probes).drop(
        "_bound", "_tighter", "_row", "_slot", "_level", *salt_cols
    )


def _prune_colocated_sites(
    sites: DataFrame, by: Sequence[str], k: int, preference: SiteRanking
) -> DataFrame:
    """Keep only the sites at each coordinate pair that can rank in the top ``k``.

    Subdividing a cell cannot separate co-located sites. At a positive distance the strongest rank
    first; at zero distance all have the same cost, so the lowest ids rank first.
    """
    location_window = Window.partitionBy(*by, "site_lat", "site_lon")
    rank_windows = location_window.orderBy(
        preference.strength.desc(), "site_id"
    ), location_window.orderBy("site_id")
    ranked = (
        sites.withColumn("_rank", F.row_number().over(window))
        for window in rank_windows
    )
    return union_all(ranked).filter(F.col("_rank") <= k).drop("_rank").distinct()


def _prune_subcells(
    subcells: DataFrame, point_keys: Sequence[str], k: int, preference: SiteRanking
) -> DataFrame:
    """Tighten each point's bound using each subcell's strongest site; drop subcells beyond it."""
    ratio_bounds = {
        "_at_best": chord_to_arc_km(grid.min_distance_to_box(POINT) - TOLERANCE_KM)
        / preference.limit,
        "_assured": _ratio_upper_bound(preference),
    }
    point_window = (
        Window.partitionBy(*point_keys)
        .orderBy("_assured")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    within_bound = F.col("_at_best") <= F.col("_bound")
    return (
        subcells.filter(preference.eligible & (preference.limit > 0))
        .filter(
            grid.min_distance_to_box(POINT)
            <= F.col("_bound") * preference.limit + TOLERANCE_KM
        )
        .withColumns(ratio_bounds)
        .withColumn(
            "_bound", F.least("_bound", F.nth_value("_assured", k).over(point_window))
        )
        .filter(within_bound)
    )
