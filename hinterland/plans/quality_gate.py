"""Validation job that cleans raw files and runs data quality checks on the result."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from hinterland.operators.audits import anchor_conflicts
from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import DISTRICT_KEY
from hinterland.operators.quality import validate_places
from hinterland.plans.ingest import clean_files
from hinterland.runtime import create_small_dataframe
from hinterland.sources.files import exists

log = logging.getLogger(__name__)

_RESULTS_SCHEMA = (
    "check_name string, element_count long, unexpected_count long, success boolean"
)


@dataclass(frozen=True)
class AnchorAudit:
    """The largest listed cities, and the subset that share a district with other rows."""

    cities: DataFrame
    conflicting: list[Row]

    @property
    def conflicts(self) -> int:
        return sum(city.conflicts for city in self.conflicting)

    @property
    def passed(self) -> bool:
        return not self.conflicting


@dataclass(frozen=True)
class QualityGateResult:
    """One row per check and the overall status (no rows and ``None`` if the input is missing)."""

    results: DataFrame
    passed: bool | None


def audit_anchors(
    places: DataFrame,
    cities: ListedCities,
    k: int = 10,
    district: Sequence[str] = DISTRICT_KEY,
    copies_once: bool = False,
) -> AnchorAudit:
    """Check that no other row shares a district with the top ``k`` listed cities; log conflicts."""
    conflict_counts = anchor_conflicts(places, cities, k, district, copies_once)
    rows = sorted(conflict_counts.collect(), key=lambda city: city.rank_no)
    cities_df = create_small_dataframe(
        places.sparkSession, rows, conflict_counts.schema
    )
    audit = AnchorAudit(cities_df, [city for city in rows if city.conflicts])
    for city in audit.conflicting:
        log.warning(
            "%s shares district %s with %d rows",
            city.name,
            city.admin2_code,
            city.conflicts,
        )
    log.info(
        "Anchor audit %s with %d conflicts",
        _format_status(audit.passed),
        audit.conflicts,
    )
    return audit


def run_quality_gate(
    spark: SparkSession,
    input_path: str,
    cities: ListedCities,
    district: Sequence[str] = DISTRICT_KEY,
) -> QualityGateResult:
    """Run the four place checks and the anchor audit on the cleaned files, without failing fast."""
    if not exists(spark, input_path):
        log.warning("Skipped the quality gate: nothing at %s", input_path)
        return QualityGateResult(
            create_small_dataframe(spark, [], _RESULTS_SCHEMA), None
        )

    places = clean_files(spark, input_path, cities, district)
    checks = validate_places(places, cities).drop("missing_count").collect()
    audit = audit_anchors(places, cities, district=district)
    row_count = checks[0].element_count
    results = [*checks, ("anchor_conflicts", row_count, audit.conflicts, audit.passed)]
    passed = all(success for *_, success in results)
    log.info("Quality gate %s", _format_status(passed))
    return QualityGateResult(
        create_small_dataframe(spark, results, _RESULTS_SCHEMA), passed
    )


def _format_status(passed: bool) -> str:
    return "passed" if passed else "failed"
