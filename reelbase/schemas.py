"""Schemas of the Bronze bundle, the Silver table and the captured replies.

The Bronze bundle is the payload pair a movie web service returns (details and
credits) plus the fetch time in epoch seconds. ``BUNDLE_SCHEMA`` is the typed
shape stored in the columnar Bronze table. JSON is read with
``lenient_schema(BUNDLE_SCHEMA)``, where every numeric or boolean leaf is a
string, so that numbers quoted as text (``"budget": "7"``) survive the parse
and are cast afterwards; a typed read schema would turn them into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


MOVIE_SCHEMA = _struct(
    ("adult", BooleanType()),
    ("belongs_to_collection", _struct(("id", LongType()), ("name", StringType()),
                                      ("poster_path", StringType()))),
    ("budget", LongType()),
    ("genres", ArrayType(_struct(("id", LongType()), ("name", StringType())))),
    ("homepage", StringType()),
    ("id", LongType()),
    ("imdb_id", StringType()),
    ("original_language", StringType()),
    ("original_title", StringType()),
    ("overview", StringType()),
    ("popularity", DoubleType()),
    ("poster_path", StringType()),
    ("production_companies", ArrayType(_struct(("id", LongType()), ("name", StringType()),
                                               ("origin_country", StringType())))),
    ("production_countries", ArrayType(_struct(("iso_3166_1", StringType()),
                                               ("name", StringType())))),
    ("release_date", StringType()),
    ("revenue", LongType()),
    ("runtime", LongType()),
    ("spoken_languages", ArrayType(_struct(("english_name", StringType()),
                                           ("iso_639_1", StringType()),
                                           ("name", StringType())))),
    ("status", StringType()),
    ("tagline", StringType()),
    ("title", StringType()),
    ("video", BooleanType()),
    ("vote_average", DoubleType()),
    ("vote_count", LongType()),
)

CAST_ENTRY = _struct(("character", StringType()), ("id", LongType()),
                     ("name", StringType()), ("order", IntegerType()))
CREW_ENTRY = _struct(("department", StringType()), ("id", LongType()),
                     ("job", StringType()), ("name", StringType()))

CREDITS_SCHEMA = _struct(
    ("cast", ArrayType(CAST_ENTRY)),
    ("crew", ArrayType(CREW_ENTRY)),
    ("id", LongType()),
)

BUNDLE_SCHEMA = _struct(
    ("movie", MOVIE_SCHEMA),
    ("credits", CREDITS_SCHEMA),
    ("fetched_at", LongType()),
)

# Columns of the stored Bronze table: the landed file name plus the bundle.
BRONZE_SCHEMA = StructType([StructField("file_name", StringType(), True)] + BUNDLE_SCHEMA.fields)

# The 22 Silver columns, in their fixed order.
SILVER_COLUMNS = [
    "id", "title", "tagline", "release_date", "genres", "belongs_to_collection",
    "original_language", "budget_musd", "revenue_musd", "production_companies",
    "production_countries", "vote_count", "vote_average", "popularity", "runtime",
    "overview", "spoken_languages", "poster_path", "cast", "cast_size", "director",
    "crew_size",
]

# Columns counted by the completeness rule: Silver plus the raw status and money.
COMPLETENESS_COLUMNS = SILVER_COLUMNS + ["status", "budget", "revenue"]

KPI_COLUMNS = SILVER_COLUMNS + ["profit_musd", "roi"]

# Placeholder words that mean "no text" in overview and tagline (compared
# after trimming spaces and lower-casing).
TEXT_PLACEHOLDERS = ["", "no data", "n/a", "na", "none", "null", "tbd", "unknown"]

SILVER_DDL = (
    "id bigint, title string, tagline string, release_date date, genres string, "
    "belongs_to_collection string, original_language string, budget_musd double, "
    "revenue_musd double, production_companies string, production_countries string, "
    "vote_count bigint, vote_average double, popularity double, runtime double, "
    "overview string, spoken_languages string, poster_path string, cast string, "
    "cast_size int, director string, crew_size int"
)


def field_names(dtype: DataType, path: str = "") -> list[str]:
    """All fields at any depth, with dots between names and ``[]`` for the elements of a list."""
    if isinstance(dtype, ArrayType):
        return [f"{path}[]", *field_names(dtype.elementType, f"{path}[]")]
    if isinstance(dtype, StructType):
        inner = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in dtype.fields]
        return [name for at, kind in inner for name in [at, *field_names(kind, at)]]
    return []


def lenient_schema(dtype: DataType) -> DataType:
    """The same shape with every numeric and boolean leaf read as text."""
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, lenient_schema(f.dataType), True)
                           for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(lenient_schema(dtype.elementType), True)
    if isinstance(dtype, StringType):
        return dtype
    return StringType()


def conform(col: Column, dtype: DataType) -> Column:
    """Cast a column read with ``lenient_schema(dtype)`` back to ``dtype``.

    Leaves are cast with ``try_cast`` so text that does not parse becomes
    NULL instead of failing the job; NULL structs and arrays stay NULL.
    """
    if isinstance(dtype, StructType):
        built = F.struct(*[conform(col.getField(f.name), f.dataType).alias(f.name)
                           for f in dtype.fields])
        return F.when(col.isNotNull(), built)
    if isinstance(dtype, ArrayType):
        return F.transform(col, lambda e: conform(e, dtype.elementType))
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, IntegralType):
        # "120.0" is a whole number too.
        return F.coalesce(col.try_cast(dtype), col.try_cast("decimal(38,10)").try_cast(dtype))
    return col.try_cast(dtype)
