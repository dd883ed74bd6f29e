"""Data-quality checks that run in a single pass and return their results as a DataFrame."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import POPULATED_CLASS, SECTION_CODE

# A lower share of listed names suggests that the large cities were dropped upstream.
MIN_LISTED_SHARE = 0.01


@dataclass(frozen=True)
class Check:
    """An expectation that must hold for at least the fraction ``mostly`` of a column's values.

    Nulls count as missing, never as unexpected, and a column with no non-null values passes.
    """

    name: str
    column: str
    expected: Column
    mostly: float = 1.0


def between(
    name: str, column: str, low: float | None = None, high: float | None = None
) -> Check:
    """Expect values to lie within inclusive bounds, either of which may be omitted."""
    expected = F.lit(True)
    if low is not None:
        expected &= F.col(column) >= low
    if high is not None:
        expected &= F.col(column) <= high
    return Check(name, column, expected)


def in_set(name: str, column: str, allowed: Iterable, mostly: float = 1.0) -> Check:
    """Expect at least the fraction ``mostly`` of values to be in the allowed set."""
    return Check(name, column, F.col(column).isin(list(allowed)), mostly)


def not_in_set(name: str, column: str, forbidden: Iterable) -> Check:
    """Expect no value to be in the forbidden set."""
    return Check(name, column, ~F.col(column).isin(list(forbidden)))


def validate(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Run all checks in one aggregation, returning one row per group and check."""

    def build_result(check: Check) -> Column:
        non_null_count = F.count(check.column)
        valid_count = F.count_if(F.isnotnull(check.column) & check.expected)
        return F.struct(
            *alias_columns(
                check_name=F.lit(check.name),
                element_count=F.count("*"),
                missing_count=F.count("*") - non_null_count,
                unexpected_count=non_null_count - valid_count,
                success=(non_null_count == 0)
                | (F.try_divide(valid_count, non_null_count) >= check.mostly),
            )
        )

    results = df.groupBy(*by).agg(F.array(*map(build_result, checks)).alias("outcomes"))
    return results.select(*by, F.inline("outcomes"))


def expect_positive_population() -> Check:
    return between("population_min", "population", low=1)


def expect_no_sections() -> Check:
    return not_in_set("no_sections", "feature_code", [SECTION_CODE])


def expect_populated_class() -> Check:
    return in_set("class_p", "feature_class", [POPULATED_CLASS])


def expect_listed_names() -> Check:
    """Expect at least ``MIN_LISTED_SHARE`` of names to match a listed city.

    Requires the ``is_listed`` flag from :meth:`ListedCities.flag_names`.
    """
    return Check("listed_names", "name", F.col("is_listed"), MIN_LISTED_SHARE)


def validate_places(
    places: DataFrame, cities: ListedCities, by: Sequence[str] = ()
) -> DataFrame:
    """Run the four checks that cleaned places should pass."""
    checks = [
        expect_positive_population(),
        expect_no_sections(),
        expect_populated_class(),
        expect_listed_names(),
    ]
    return validate(cities.flag_names(places), checks, by)
