"""Schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()

# The 19 fields of a gazetteer dump, in file order. Codes are strings to preserve leading zeros.
GAZETTEER_SCHEMA = StructType(
    _fields(
        geonameid=_LONG,
        name=_TEXT,
        asciiname=_TEXT,
        alternatenames=_TEXT,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        feature_class=_TEXT,
        feature_code=_TEXT,
        country_code=_TEXT,
        cc2=_TEXT,
        admin1_code=_TEXT,
        admin2_code=_TEXT,
        admin3_code=_TEXT,
        admin4_code=_TEXT,
        population=_LONG,
        elevation=_INT,
        dem=_TEXT,
        timezone=_TEXT,
        modification_date=_TEXT,
    )
)

# Columns that the cleaning stage outputs for the catchment jobs, in export order.
PLACE_COLUMNS = (
    "geonameid",
    "name",
    "population",
    "latitude",
    "longitude",
    "feature_code",
    "feature_class",
    "admin2_code",
)
PLACES_SCHEMA = StructType([GAZETTEER_SCHEMA[name] for name in PLACE_COLUMNS])

LINES_SCHEMA = StructType(_fields(line_no=_LONG, file_name=_TEXT, line=_TEXT))

GAZETTEER_CHANGES_SCHEMA = StructType(
    _fields(change_id=_LONG, file_date=DateType(), received_at=TimestampType())
    + GAZETTEER_SCHEMA.fields
)

GAZETTEER_DELETES_SCHEMA = StructType(
    _fields(
        geonameid=_LONG,
        name=_TEXT,
        delete_comment=_TEXT,
        file_date=DateType(),
        received_at=TimestampType(),
    )
)

PLACE_UPDATES_SCHEMA = StructType(
    _fields(update_id=_LONG, updated_at=TimestampType()) + PLACES_SCHEMA.fields
)

LISTED_CITIES_SCHEMA = StructType(_fields(city_name=_TEXT, alias=_TEXT))

LETTER_MAP_SCHEMA = StructType(_fields(letter=_TEXT, latin=_TEXT))

GENERIC_WORDS_SCHEMA = StructType(_fields(word=_TEXT))

SCENARIOS_SCHEMA = StructType(
    _fields(
        scenario_id=_LONG,
        scenario_name=_TEXT,
        threshold=_LONG,
        min_km=_DOUBLE,
        max_km=_DOUBLE,
        max_rounds=_INT,
    )
)
