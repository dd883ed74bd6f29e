"""Report tables for a completed growth run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns, max_by_size, total
from hinterland.functions.formatting import (
    format_count,
    format_fixed,
    format_gain,
    format_growth,
    km_to_meters,
)
from hinterland.operators.assignment import (
    ASSIGNMENT_COLUMNS,
    attach_hub_columns,
    best_hubs,
    aggregate_hub_gains,
)
from hinterland.operators.growth import Catchments
from hinterland.operators.ordering import with_running_total
from hinterland.runtime import materialize

SUMMARY_COLUMNS = (
    "geonameid",
    "name",
    "population",
    "added_towns",
    "added_pop",
    "current_pop",
    "growth_pct",
    "radius_km",
)

# Metrics used to rank hubs, each mapped to its display formatter.
METRIC_FORMATS = {
    "current_pop": format_count,
    "added_pop": format_gain,
    "growth_pct": format_growth,
    "added_towns": lambda column: F.col(column).cast("string"),
}

# Map labels for places that have no score of their own.
HUB_LABEL = "N/A (Center)"
UNASSIGNED_LABEL = "None"


def summarize_catchments(run: Catchments) -> DataFrame:
    """Return each hub's final population, gains, growth and radius."""
    return run.hubs.select(*run.by, *SUMMARY_COLUMNS)


def get_final_points(run: Catchments) -> DataFrame:
    """Return every point with its assignment columns, which are null for unassigned points."""
    assignments = attach_hub_columns(
        run.assignments, run.seeds, run.by, metro_name="name"
    )
    return _with_assignments(run, assignments, "left").select(
        *run.points.columns, *ASSIGNMENT_COLUMNS
    )


def get_points_with_hub_ids(run: Catchments) -> DataFrame:
    """Like :func:`get_final_points`, but without looking up hub names."""
    return _with_assignments(run, run.assignments, "left")


def _with_assignments(run: Catchments, assignments: DataFrame, how: str) -> DataFrame:
    return run.points.join(assignments.drop("population"), [*run.by, "geonameid"], how)


def summarize_catchment_rounds(run: Catchments) -> DataFrame:
    """Return each hub's starting population, radius and gains per round.

    Covers every round up to the last one that assigned a point.
    """
    hub_keys = [*run.by, "metro_id"]
    round_numbers = list(range(1, run.productive_rounds + 1))
    round_no = F.explode(F.lit(round_numbers).cast("array<int>"))
    hub_rounds = run.seeds.frame.select(
        *run.by, "population", *alias_columns(metro_id="geonameid", round_no=round_no)
    )
    assignments = run.assignments.withColumnRenamed("iteration_captured", "round_no")
    gains = run.seeds.derive(
        aggregate_hub_gains(assignments, [*run.by, "round_no"]), len(round_numbers)
    )
    cumulative_gain = F.sum("gained_pop").over(
        Window.partitionBy(*hub_keys).orderBy("round_no")
    )
    return (
        hub_rounds.join(gains.join_side, [*hub_keys, "round_no"], "left")
        .fillna(0, ["gained_towns", "gained_pop"])
        .withColumn(
            "start_pop", F.col("population") + cumulative_gain - F.col("gained_pop")
        )
        .withColumn("radius_km", run.reach("start_pop"))
        .select(
            *hub_keys,
            "round_no",
            "start_pop",
            "radius_km",
            "gained_towns",
            "gained_pop",
        )
    )


def compute_catchment_status(run: Catchments) -> DataFrame:
    """Compute each group's coverage, number of rounds and convergence status.

    A run only counts as converged once a round has assigned no points.
    """
    point_counts = run.points.groupBy(*run.by).agg(F.count("*").alias("points"))
    return (
        run.standings.unionByName(point_counts, allowMissingColumns=True)
        .groupBy(*run.by)
        .agg(
            F.count("geonameid").alias("hubs"),
            total("points").alias("points"),
            total("added_towns").alias("assigned"),
            total("added_pop").alias("assigned_pop"),
            F.coalesce(F.max("last_win"), F.lit(0)).alias("rounds"),
            (F.count_if(F.col("last_win") >= run.rules.max_rounds) == 0).alias(
                "converged"
            ),
        )
    )


def compute_stored_status(
    hubs: DataFrame, points: DataFrame, max_rounds: int
) -> DataFrame:
    """Like :func:`compute_catchment_status`, but from an ungrouped run's final hubs and points."""
    gains = hubs.select("added_towns", "added_pop")
    rounds = F.coalesce(F.max("iteration_captured"), F.lit(0))
    return gains.unionByName(
        points.select("iteration_captured"), allowMissingColumns=True
    ).agg(
        F.count("added_towns").alias("hubs"),
        F.count_if(F.isnull("added_towns")).alias("points"),
        total("added_towns").alias("assigned"),
        total("added_pop").alias("assigned_pop"),
        *alias_columns(rounds=rounds, converged=rounds < max_rounds),
    )


def get_top_hubs(hubs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the top hub for each metric in ``METRIC_FORMATS``, breaking ties by lowest id."""

    def metric_struct(metric: str) -> Column:
        value = F.col(metric).cast("double")
        display = METRIC_FORMATS[metric](metric)
        return F.struct(
            *alias_columns(metric=F.lit(metric), metric_value=value, display=display)
        )

    hub_struct = F.struct(
        F.col("geonameid").alias("metro_id"), "name", "metric_value", "display"
    )
    return (
        hubs.select(
            *by,
            "geonameid",
            "name",
            F.inline(F.array(*map(metric_struct, METRIC_FORMATS))),
        )
        .groupBy(*by, "metric")
        .agg(max_by_size(hub_struct, "metric_value").alias("leader"))
        .select(*by, "metric", "leader.*")
    )


def format_metrics(hubs: DataFrame) -> DataFrame:
    """Format each hub's metrics for display and convert its radius to metres."""
    return hubs.select(
        "geonameid",
        "name",
        *(
            formatter(metric).alias(metric)
            for metric, formatter in METRIC_FORMATS.items()
        ),
        km_to_meters("radius_km").alias("radius_meters"),
    )


def label_places(hubs: DataFrame, points: DataFrame) -> DataFrame:
    """Union final hubs and points, and add their ``role``. A hub belongs to its own catchment."""
    hub_columns = {
        "role": F.lit("hub"),
        "metro_id": F.col("geonameid"),
        "metro_name": F.col("name"),
    }
    role = F.when(F.isnull("metro_id"), "unassigned").otherwise("assigned")
    return hubs.withColumns(hub_columns).unionByName(
        points.withColumn("role", role), allowMissingColumns=True
    )


def build_place_roles(run: Catchments) -> DataFrame:
    """Return every hub and point with its role, catchment and labels, for rendering on a map."""
    is_hub = F.col("role") == "hub"
    is_unassigned = F.col("role") == "unassigned"
    when_unassigned = F.when(is_unassigned, UNASSIGNED_LABEL)
    labels = alias_columns(
        catchment_name=when_unassigned.otherwise(F.col("metro_name")),
        impact_label=when_unassigned.when(is_hub, HUB_LABEL).otherwise(
            format_fixed("impact", 4)
        ),
        radius_meters=km_to_meters("radius_km"),
    )
    return label_places(run.hubs, get_final_points(run)).select(
        *run.by, "geonameid", "name", "population", "role", *labels
    )


def build_assignment_links(run: Catchments) -> DataFrame:
    """Build the origin-destination table: each assigned point with its hub's coordinates."""
    hub_columns = {
        "metro_name": "name",
        "target_lat": "latitude",
        "target_lon": "longitude",
    }
    origin_columns = ("geonameid", "population", "latitude", "longitude")
    assigned = _with_assignments(run, run.assignments, "inner")
    links = assigned.select(*run.by, *origin_columns, "metro_id", "distance_km")
    return attach_hub_columns(links, run.seeds, run.by, **hub_columns).select(
        *run.by, *origin_columns, "metro_id", *hub_columns, "distance_km"
    )


def compute_catchment_regret(run: Catchments) -> DataFrame:
    """Return the assigned points whose best hub under the final radii is not their own."""
    by, model = run.by, run.model
    position_columns = (*by, "geonameid", "latitude", "longitude")
    hubs = materialize(
        run.hubs.select(*position_columns, run.reach("current_pop").alias("radius_km"))
    )
    assignments = attach_hub_columns(run.assignments, hubs, by, radius_km="radius_km")
    assigned = _with_assignments(run, assignments, "inner").select(
        *position_columns,
        "iteration_captured",
        *alias_columns(own_id="metro_id", final_impact=model.score()),
    )
    return (
        best_hubs(assigned, hubs, model, by=by)
        .filter(F.col("metro_id") != F.col("own_id"))
        .select(
            *by,
            "geonameid",
            "iteration_captured",
            F.col("own_id").alias("metro_id"),
            F.col("metro_id").alias("preferred_id"),
            "final_impact",
            F.col("impact").alias("preferred_impact"),
        )
    )


def compute_coverage_by_area(
    run: Catchments, area: Sequence[str] = ("admin2_code",)
) -> DataFrame:
    """Compute each area's assignment coverage and its main hub by assigned population."""
    is_assigned = F.isnotnull("metro_id")
    towns = F.col("towns")
    population = F.col("population")
    assigned_pop = F.when(is_assigned, population)
    return (
        get_points_with_hub_ids(run)
        .groupBy(*run.by, *area, "metro_id")
        .agg(*alias_columns(towns=F.count("*"), population=F.sum("population")))
        .groupBy(*run.by, *area)
        .agg(
            F.sum(towns).alias("points"),
            F.sum(population).alias("point_pop"),
            total(F.when(is_assigned, towns)).alias("assigned"),
            total(assigned_pop).alias("assigned_pop"),
            F.count("metro_id").alias("hubs"),
            max_by_size("metro_id", assigned_pop, "metro_id").alias("main_metro_id"),
        )
    )


def compute_catchment_extent(
    run: Catchments, percents: Sequence[int] = (50, 80)
) -> DataFrame:
    """Compute each catchment's maximum distance and population-weighted mean and percentiles.

    Only assigned points with a positive population count, and percentiles are not interpolated.
    """
    catchment_keys = [*run.by, "metro_id"]
    distance = F.col("distance_km")
    populated = run.assignments.filter(F.col("population") > 0).drop(
        "impact", "iteration_captured"
    )
    cumulative = with_running_total(
        populated, catchment_keys, ["distance_km", "geonameid"], "population"
    )

    def percentile_distance(percent: int) -> Column:
        reaches_percentile = (
            F.col("running_total") * 100 >= F.col("group_total") * percent
        )
        return F.min(F.when(reaches_percentile, distance)).alias(f"p{percent}_km")

    return cumulative.groupBy(*catchment_keys).agg(
        F.count("*").alias("points"),
        F.max(distance).alias("max_km"),
        (F.sum(distance * F.col("population")) / F.sum("population")).alias("mean_km"),
        *map(percentile_distance, percents),
    )
