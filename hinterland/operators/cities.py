"""Match gazetteer records against a user-supplied list of cities."""

from collections.abc import Iterable, Mapping
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.operators.joins import join_lookup
from hinterland.runtime import (
    INLINE_CITIES,
    Measured,
    persistent_stages,
    materialize,
    create_small_dataframe,
    union_all,
)
from hinterland.schemas import LISTED_CITIES_SCHEMA

# Length of the alias prefix used as the join key. Matches are then checked against the full alias.
ALIAS_KEY_LENGTH = 6


class ListedCities:
    """Cities that form their own district, each with a ``city_name`` and an optional ``alias``.

    A record matches a city if its ``name`` or ``asciiname`` equals the city's name, or if its
    ``alternatenames`` contains the alias as a substring. Matching is sensitive to case, accents
    and whitespace.

    A short list is inlined as a predicate. A longer one is joined instead of collected.
    """

    def __init__(self, cities: DataFrame) -> None:
        self.frame = cities.select(*LISTED_CITIES_SCHEMA.names)
        inline_limit = INLINE_CITIES.get(cities.sparkSession)
        head = self.frame.take(inline_limit + 1)
        self._is_short = len(head) <= inline_limit
        self._names = [city.city_name for city in head]
        self._aliases = sorted({city.alias for city in head} - {None})

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        names: Iterable[str],
        aliases: Mapping[str, str] | None = None,
    ) -> "ListedCities":
        """Build the list from city names and an optional name-to-alias mapping."""
        rows = [(name, (aliases or {}).get(name)) for name in dict.fromkeys(names)]
        return cls(create_small_dataframe(spark, rows, LISTED_CITIES_SCHEMA))

    def flag_names(self, records: DataFrame) -> DataFrame:
        """Add an ``is_listed`` column indicating whether ``name`` exactly matches a listed city."""
        return self._flag_equal(records, "name", "is_listed")

    def candidates(self, records: DataFrame) -> DataFrame:
        """Return the records that match any city by name, ASCII name or alias."""
        flagged = self._flag_equal(records, "name", "_by_name")
        flagged = self._flag_equal(flagged, "asciiname", "_by_ascii")
        flagged = self._flag_alias(flagged, "_by_alias")
        return flagged.filter("_by_name OR _by_ascii OR _by_alias").select(
            *records.columns
        )

    def matches(self, records: DataFrame) -> DataFrame:
        """Return one row per matching record, ``city_name`` and ``matched_column``."""
        candidates = materialize(self.candidates(records)).frame

        def join_on_city_name(column: str) -> DataFrame:
            names = self._table.frame.select(
                "city_name", F.col("city_name").alias(column)
            )
            return join_lookup(candidates, self._table.derive(names, 2), [column])

        matches_by_column = {
            "name": join_on_city_name("name"),
            "asciiname": join_on_city_name("asciiname"),
            "alternatenames": self._join_aliases(candidates),
        }
        return union_all(
            df.withColumn("matched_column", F.lit(column))
            for column, df in matches_by_column.items()
        )

    @cached_property
    def _table(self) -> Measured:
        keyed = self.frame.withColumn("_key", F.left("alias", F.lit(ALIAS_KEY_LENGTH)))
        with persistent_stages():
            return materialize(keyed, key_lengths=F.collect_set(F.length("_key")))

    def _flag_equal(self, records: DataFrame, column: str, flag_col: str) -> DataFrame:
        if self._is_short:
            flagged = records.withColumn(flag_col, F.col(column).isin(self._names))
        else:
            names = self._table.frame.select(
                *alias_columns(**{column: "city_name", flag_col: F.lit(True)})
            )
            flagged = join_lookup(
                records, self._table.derive(names.distinct()), [column], "left"
            )
        return flagged.select(
            *records.columns, F.coalesce(flag_col, F.lit(False)).alias(flag_col)
        )

    def _flag_alias(self, records: DataFrame, flag_col: str) -> DataFrame:
        if self._is_short:
            conditions = (
                F.col("alternatenames").contains(alias) for alias in self._aliases
            )
            return records.withColumn(flag_col, reduce(or_, conditions, F.lit(False)))
        alias_matches = self._join_aliases(records.select("alternatenames"))
        flag_lookup = alias_matches.select(
            "alternatenames", F.lit(True).alias(flag_col)
        ).distinct()
        return join_lookup(records, flag_lookup, ["alternatenames"], "left")

    def _join_aliases(self, records: DataFrame) -> DataFrame:
        """Find substring matches by equi-joining the text's character n-grams to alias prefixes."""
        ngrams = [
            F.regexp_extract_all("alternatenames", F.lit(f"(?s)(?=(.{{{length}}}))"))
            for length in self._table.metrics["key_lengths"] or [ALIAS_KEY_LENGTH]
        ]
        keyed = records.withColumn(
            "_key", F.explode(F.array_distinct(F.concat(*ngrams)))
        )
        return (
            join_lookup(keyed, self._table, ["_key"])
            .filter(F.contains("alternatenames", "alias"))
            .drop("_key", "alias")
        )
