"""Group places into urban regions, dense clusters of uncovered points, and hierarchies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns, max_by_size
from hinterland.functions.geo import is_located
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators import grid
from hinterland.operators.assignment import select_hub_positions
from hinterland.operators.cleaning import MEASURE_COLUMNS, dedup_by_key
from hinterland.operators.competition import find_uncovered_points
from hinterland.operators.graph import summarize_forest
from hinterland.operators.joins import join_lookup, join_salted, with_group_aggregates
from hinterland.operators.linkage import cluster_overlapping_discs
from hinterland.operators.nearest import SiteRanking, find_best_sites
from hinterland.operators.spatial import as_sites
from hinterland.runtime import Measured, materialize, union_all

# Nearly all places have a reach below this multiple of the minimum, so they can use a much finer grid.
TYPICAL_REACH_FACTOR = 1.2


def find_hub_conurbations(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Group hubs whose reaches overlap, directly or transitively, into urban regions."""
    discs = select_hub_positions(places, model).withColumnRenamed(
        "radius_km", "disc_km"
    )
    region_aggs = {
        "region_id": max_by_size("geonameid"),
        "region_hubs": F.count("*"),
        "region_pop": F.sum("population"),
    }
    members = _label_overlap_components(discs, "population")
    return with_group_aggregates(members, ["component"], **region_aggs).select(
        "geonameid", *region_aggs
    )


def _label_overlap_components(discs: DataFrame, *extra_columns: str) -> Measured:
    """Return each disc's id and connected ``component``. An isolated disc is its own component."""
    component = F.coalesce("component", "geonameid").alias("component")
    return materialize(
        cluster_overlapping_discs(discs).select("geonameid", *extra_columns, component)
    )


def find_uncovered_clusters(
    places: DataFrame,
    model: CatchmentModel = DEFAULT_MODEL,
    eps_km: float = 3.0,
    min_points: int = 4,
) -> DataFrame:
    """Find dense clusters among the points with valid coordinates that no hub reaches."""
    return find_density_clusters(
        find_uncovered_points(places, model), eps_km, min_points
    )


def find_density_clusters(
    points: DataFrame, eps_km: float, min_points: int
) -> DataFrame:
    """Run exact DBSCAN (Ester et al., 1996) on the points with valid coordinates.

    A core point has at least ``min_points`` points within ``eps_km``, including itself. Connected
    core points form a cluster labelled with its lowest core id. A non-core point is assigned to the
    cluster of its nearest core point within ``eps_km``, or to no cluster if there is none.
    """
    point_columns = ("geonameid", "latitude", "longitude")
    located = materialize(points.filter(is_located()).select(*point_columns))

    # If a cube of diameter eps_km holds min_points, they are all core and need no neighbour search.
    cube = F.array(
        *grid.cube_indices(grid.to_cartesian(), grid.edge_for_diameter(eps_km))
    )
    with_cube = located.frame.withColumn("cube", cube)
    dense_cubes = materialize(
        with_cube.groupBy("cube").count().filter(F.col("count") >= min_points)
    )
    dense_points = join_lookup(with_cube, dense_cubes, ["cube"], "left_semi").select(
        *point_columns
    )
    sparse_points = join_lookup(with_cube, dense_cubes, ["cube"], "left_anti").select(
        *point_columns
    )

    sites = located.derive(as_sites(located.frame, eps_km))
    nearest = find_best_sites(
        located.derive(sparse_points), sites, eps_km, k=min_points
    )
    neighbours = materialize(nearest.drop("site_lat", "site_lon", "radius_km")).frame
    core_points = dense_points.unionByName(
        neighbours.filter(F.col("site_rank") == min_points).select(*point_columns)
    )

    components = _label_overlap_components(
        core_points.withColumn("disc_km", F.lit(eps_km / 2))
    )
    with_cluster_id = with_group_aggregates(
        components, ["component"], cluster_id=F.min("geonameid")
    )
    core_labels = with_cluster_id.select("geonameid", "cluster_id")

    # Non-core points have fewer than min_points neighbours, so the top-k search returned them all.
    rank_if_core = F.when(F.isnotnull("cluster_id"), F.col("site_rank"))
    non_core_labels = (
        neighbours.filter(F.col("sites_found") < min_points)
        .join(core_labels.withColumnRenamed("geonameid", "site_id"), "site_id", "left")
        .groupBy("geonameid")
        .agg(
            *alias_columns(
                is_core=F.lit(False), cluster_id=F.min_by("cluster_id", rank_if_core)
            )
        )
    )
    return non_core_labels.unionByName(core_labels.withColumn("is_core", F.lit(True)))


def build_place_hierarchy(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Build a parent-child hierarchy of all inhabited places, with no population threshold.

    A place's parent is the highest-scoring place that reaches it and has a strictly larger population.
    """
    inhabited = places.filter(F.col("population") > 0).select(
        "geonameid", *MEASURE_COLUMNS
    )
    located = inhabited.filter(is_located())
    unlocated = inhabited.filter(~is_located().eqNullSafe(True))
    with_parent = join_salted(
        located, _find_tier_parents(located, model), MEASURE_COLUMNS, "left"
    )
    nodes = with_parent.unionByName(unlocated, allowMissingColumns=True).select(
        *alias_columns(node="geonameid", parent="parent", weight="population")
    )
    id_columns = alias_columns(geonameid="node", parent_id="parent", root_id="root")
    return summarize_forest(nodes).select(
        *id_columns, "depth", *alias_columns(subtree_pop="subtree_weight")
    )


def _find_tier_parents(places: DataFrame, model: CatchmentModel) -> Measured:
    """Find the ``parent`` of each *tier*, a group of places with equal coordinates and population.

    A larger place at the same coordinates has the maximum score, so only the top tier at each location
    needs a spatial search. Grouping first limits each window partition to one row per population.
    """
    location_window = Window.partitionBy("latitude", "longitude").orderBy(
        F.desc("population")
    )
    larger_tiers_window = location_window.rowsBetween(Window.unboundedPreceding, -1)
    tiers = materialize(
        places.groupBy(*MEASURE_COLUMNS)
        .agg(F.min("geonameid").alias("geonameid"))
        .withColumn("parent", F.min("geonameid").over(larger_tiers_window))
        .withColumn(
            "is_widest", model.reach() == F.first(model.reach()).over(location_window)
        )
    )
    top_tiers = tiers.frame.filter(F.isnull("parent")).select(
        "geonameid", *MEASURE_COLUMNS
    )
    sites = as_sites(
        tiers.frame.filter("is_widest"), model.reach(), site_population="population"
    )
    ranking = SiteRanking(
        cost=-model.score(),
        eligible=F.col("site_population") > F.col("population"),
        strength=F.col("site_population"),
    )
    typical_km = min(TYPICAL_REACH_FACTOR * model.min_km, model.max_km)
    is_typical = F.col("radius_km") <= typical_km
    candidates = (
        find_best_sites(
            tiers.derive(top_tiers),
            tiers.derive(sites.filter(is_typical)),
            typical_km,
            ranking,
        ),
        find_best_sites(
            tiers.derive(top_tiers), sites.filter(~is_typical), model.max_km, ranking
        ),
    )
    best_matches = dedup_by_key(
        union_all(candidates), ["geonameid"], [ranking.cost, "site_id"]
    )
    colocated = tiers.frame.filter(F.isnotnull("parent")).select(
        *MEASURE_COLUMNS, "parent"
    )
    return tiers.derive(
        colocated.unionByName(
            best_matches.select(*MEASURE_COLUMNS, *alias_columns(parent="site_id"))
        )
    )
