"""Gazetteer cleaning and catchment analysis on Apache Spark."""

from hinterland.model import CatchmentModel
from hinterland.operators.assignment import (
    assign_once,
    best_hubs,
    radius_join,
    seed_hubs,
    seed_points,
)
from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import as_places, clean_gazetteer
from hinterland.operators.growth import Catchments, grow_catchments
from hinterland.operators.hub_search import HubSearch
from hinterland.operators.quality import validate
from hinterland.operators.scenarios import grow_scenarios
from hinterland.sources.gazetteer_text import read_gazetteer

__all__ = [
    "CatchmentModel",
    "Catchments",
    "HubSearch",
    "ListedCities",
    "as_places",
    "assign_once",
    "best_hubs",
    "clean_gazetteer",
    "grow_catchments",
    "grow_scenarios",
    "radius_join",
    "read_gazetteer",
    "seed_hubs",
    "seed_points",
    "validate",
]
