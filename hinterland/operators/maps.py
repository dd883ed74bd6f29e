"""Build tables for rendering large sets of places on a map: grids, samples and palette slots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns, max_by_size, total
from hinterland.functions.geo import is_located
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators.assignment import select_point_positions, seed_hubs
from hinterland.operators.cleaning import MEASURE_COLUMNS
from hinterland.operators.hub_search import HubSearch
from hinterland.operators.joins import join_lookup
from hinterland.operators.ordering import with_running_total
from hinterland.runtime import materialize

PALETTE_SIZE = 21
NO_SLOT = -1


def _map_cell(cell_degrees: float) -> list[Column]:
    return alias_columns(
        cell_y=F.floor(F.col("latitude") / cell_degrees),
        cell_x=F.floor(F.col("longitude") / cell_degrees),
    )


def build_population_grid(
    places: DataFrame,
    model: CatchmentModel = DEFAULT_MODEL,
    finest_degrees: float = 0.25,
    zoom_levels: int = 3,
) -> DataFrame:
    """Aggregate places into grid cells at each zoom level and pick a label for each cell.

    Cell edges shrink by a factor of four per level. Places are aggregated once at the finest
    level, and the coarser levels are rolled up from those cells.
    """
    finest_cells = (
        places.filter(is_located())
        .groupBy(*_map_cell(finest_degrees))
        .agg(
            F.count("*").alias("place_count"),
            total("population").alias("population"),
            F.count_if(model.is_hub()).alias("hubs"),
            F.max("population").alias("label_pop"),
            max_by_size("geonameid").alias("label_id"),
        )
    )
    zoom_cell_cols = (
        F.expr(f"shiftright({axis}, 2 * ({zoom_levels - 1} - zoom))").alias(axis)
        for axis in ("cell_y", "cell_x")
    )
    return (
        finest_cells.withColumn("zoom", F.explode(F.lit(list(range(zoom_levels)))))
        .groupBy("zoom", *zoom_cell_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("place_count", "population", "hubs")
            ),
            max_by_size("label_id", "label_pop", "label_id").alias("label_id"),
        )
    )


def sample_map_places(
    places: DataFrame,
    model: CatchmentModel = DEFAULT_MODEL,
    max_per_cell: int = 20,
    cell_degrees: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return all hubs and a uniform sample of each cell's points, with sampling weights.

    Points are ranked by a hash of their id, so the sample is deterministic. Spark applies the
    per-cell limit before the shuffle.
    """
    cell_keys = ["cell_y", "cell_x"]
    located = places.filter(is_located()).select(
        "geonameid", *_map_cell(cell_degrees), model.is_hub().alias("is_hub")
    )
    points = located.filter("NOT is_hub")
    sample_window = Window.partitionBy(*cell_keys).orderBy(
        F.xxhash64(F.lit(seed), "geonameid"), "geonameid"
    )
    sampled = points.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= max_per_cell
    )
    weights = points.groupBy(*cell_keys).agg(
        F.greatest(F.count("*") / max_per_cell, F.lit(1.0)).alias("weight")
    )
    hubs = located.filter("is_hub").withColumn("weight", F.lit(1.0))
    return hubs.unionByName(sampled.drop("draw").join(weights, cell_keys))


def select_distinct_names(places: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct names in each ``by`` group, including null."""
    return places.select(*by, "name").distinct()


def assign_palette_slots(places: DataFrame, num_slots: int = PALETTE_SIZE) -> DataFrame:
    """Assign each distinct name its zero-based index in code point order, modulo ``num_slots``."""
    numbered = with_running_total(select_distinct_names(places).dropna(), [], ["name"])
    return numbered.select(
        "name", ((F.col("running_total") - 1) % num_slots).cast("int").alias("slot")
    )


def build_category_index(
    places: DataFrame,
    model: CatchmentModel = DEFAULT_MODEL,
    num_slots: int = PALETTE_SIZE,
) -> DataFrame:
    """Map each hub and point to its single-pass catchment name and that name's palette slot."""
    hubs = materialize(
        seed_hubs(places.select("geonameid", "name", *MEASURE_COLUMNS), model)
    )
    hubs_with_slot = join_lookup(
        hubs.frame, hubs.derive(assign_palette_slots(hubs.frame, num_slots)), ["name"]
    )
    palette = hubs_with_slot.select(
        *alias_columns(metro_id="geonameid", catchment_name="name"), "slot"
    )

    points = HubSearch(hubs, model).best(select_point_positions(places, model))
    members = hubs.frame.select(
        "geonameid", F.col("geonameid").alias("metro_id")
    ).unionByName(points.select("geonameid", "metro_id"))
    return join_lookup(members, hubs.derive(palette), ["metro_id"], "left").select(
        "geonameid", "catchment_name", F.coalesce("slot", F.lit(NO_SLOT)).alias("slot")
    )
