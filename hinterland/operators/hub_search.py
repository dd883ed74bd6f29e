"""Find the best hubs for each point, using a broadcast join to avoid a shuffle where possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import with_pushdown_barrier, alias_columns
from hinterland.functions.geo import EARTH_RADIUS_KM, haversine_km
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators import grid
from hinterland.operators.grid import CELL, POINT, SITE, TOLERANCE_KM
from hinterland.operators.nearest import SiteRanking, find_best_sites
from hinterland.operators.spatial import as_sites, replicate_sites_to_cells
from hinterland.runtime import CELL_CAPACITY, Measured, materialize

# Columns returned for each matched hub.
MATCH_COLUMNS = ("metro_id", "radius_km", "distance_km", "impact")

# Smaller cells have shorter candidate lists, but each hub is replicated to more cells.
CELLS_PER_REACH = 2


class HubSearch:
    """A reusable spatial index over hubs that each have a ``radius_km``.

    The best hub is the one with the highest score, i.e. the smallest distance relative to its
    reach, so it is not necessarily the nearest or largest. Ties are broken by lowest id. Only hubs
    that match a point on the ``by`` columns are considered.

    If the hubs are small enough to broadcast and no grid cell has too many candidates, each point
    looks up its cell's candidate list and ranks it without a shuffle. Otherwise the search falls
    back to :func:`find_best_sites`.
    """

    def __init__(
        self,
        hubs: DataFrame | Measured,
        model: CatchmentModel = DEFAULT_MODEL,
        by: Sequence[str] = (),
    ) -> None:
        self._model, self._by = model, by
        if isinstance(hubs, Measured):
            self._sites = hubs.derive(as_sites(hubs.frame, "radius_km", *by))
        else:
            self._sites = materialize(as_sites(hubs, "radius_km", *by))
        self._lists = self._short_lists()

    def ranked(self, points: DataFrame, k: int, key: str = "geonameid") -> DataFrame:
        """Add ``matches``: an array of up to ``k`` hubs that reach each point, best first.

        The ``by`` columns and ``key`` together must uniquely identify a point.
        """
        return self._look_up(points, k) if self._lists else self._search(points, k, key)

    def every_match(self, points: DataFrame) -> DataFrame | None:
        """Like :meth:`ranked` for all hubs in reach. Return None if there is no broadcast index."""
        return self._lists and self._look_up(
            points, self._lists.metrics["longest"] or 1
        )

    def best(self, points: DataFrame, key: str = "geonameid") -> DataFrame:
        """Add the ``MATCH_COLUMNS`` of each point's best hub, or nulls if no hub reaches it."""
        best_match_cols = {
            name: F.expr(f"get(matches, 0).{name}") for name in MATCH_COLUMNS
        }
        return self.ranked(points, 1, key).withColumns(best_match_cols).drop("matches")

    def winners(self, points: DataFrame, key: str = "geonameid") -> DataFrame:
        """Like :meth:`best`, but drop the points that no hub reaches."""
        return self.best(points, key).filter("metro_id IS NOT NULL")

    def uncovered(self, points: DataFrame) -> DataFrame:
        """Return the points that no hub reaches."""
        return self.best(points).filter("metro_id IS NULL").drop(*MATCH_COLUMNS)

    def _short_lists(self) -> Measured | None:
        """Collect each cell's candidate ``_hubs``; None if too large to broadcast or too dense."""
        replicated = replicate_sites_to_cells(
            self._sites, self._model.max_km, CELLS_PER_REACH
        )
        if not replicated.fits_broadcast:
            return None
        # A dot product threshold is the cheapest way to test chord distance <= radius_km.
        min_dot = F.expr(
            f"{EARTH_RADIUS_KM**2 - TOLERANCE_KM}D - radius_km * radius_km / 2"
        )
        site_cols = ("site_id", "site_lat", "site_lon", "radius_km", *SITE)
        hub = F.struct(*site_cols, min_dot.alias("least_dot"))
        per_cell = replicated.frame.groupBy(*self._by, CELL).agg(
            F.collect_list(hub).alias("_hubs")
        )
        cell_index = materialize(per_cell, longest=F.max(F.size("_hubs")))
        within_capacity = (cell_index.metrics["longest"] or 0) <= CELL_CAPACITY.get(
            per_cell.sparkSession
        )
        return cell_index if within_capacity and cell_index.fits_broadcast else None

    def _look_up(self, points: DataFrame, k: int) -> DataFrame:
        def with_distance(hub: Column) -> Column:
            distance = haversine_km("latitude", "longitude", hub.site_lat, hub.site_lon)
            return F.struct(
                *alias_columns(id=hub.site_id, radius=hub.radius_km, distance=distance)
            )

        dot = " + ".join(
            f"hub.{site_axis} * {point_axis}"
            for site_axis, point_axis in zip(SITE, POINT)
        )
        candidates = F.transform(
            F.expr(f"filter(_hubs, hub -> {dot} >= hub.least_dot)"), with_distance
        )
        hubs_in_reach = F.filter(candidates, lambda hub: hub.distance <= hub.radius)
        matches = F.transform(
            hubs_in_reach, lambda hub: self._match(hub.id, hub.radius, hub.distance)
        )
        top_k = F.coalesce(F.slice(F.sort_array(matches), 1, k), F.array())
        return (
            grid.with_position(points)
            .withColumn(
                CELL, grid.cell_key(POINT, self._model.max_km / CELLS_PER_REACH)
            )
            .join(self._lists.join_side, [*self._by, CELL], "left")
            .withColumn("matches", top_k)
            .select(
                *points.columns,
                with_pushdown_barrier(F.col("matches")).alias("matches"),
            )
        )

    def _search(self, points: DataFrame, k: int, key: str) -> DataFrame:
        model, point_keys = self._model, [*self._by, key]
        materialized = materialize(points, columnar=True)
        positions = materialized.derive(
            materialized.frame.select(*point_keys, "latitude", "longitude")
        )
        ranking = SiteRanking(cost=-model.score())
        best_sites = find_best_sites(
            positions, self._sites, model.max_km, ranking, key=key, by=self._by, k=k
        )
        match = self._match(F.col("site_id"), F.col("radius_km"), F.col("distance_km"))
        ranked = best_sites.groupBy(*point_keys).agg(
            F.sort_array(F.collect_list(match)).alias("matches")
        )
        return materialized.frame.join(ranked, point_keys, "left").select(
            *points.columns, F.coalesce("matches", F.array()).alias("matches")
        )

    def _match(self, hub_id: Column, radius: Column, distance: Column) -> Column:
        """Build a struct of the ``MATCH_COLUMNS``, led by a cost so the best hub sorts first."""
        impact = self._model.score(distance, radius)
        values = dict(zip(MATCH_COLUMNS, (hub_id, radius, distance, impact)))
        return F.struct(*alias_columns(cost=-impact, **values))
