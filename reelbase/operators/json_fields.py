"""Which fields and value types JSON texts hold, at any depth and without a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbase.session import cut_lineage

_JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = F.create_map(*[F.lit(x) for pair in _JSON_TYPES.items() for x in pair])
    return F.coalesce(F.try_element_at(names, kind), F.lit("number"))


def json_fields(texts: DataFrame, group: str, body: str) -> DataFrame:
    """(group, field, json_type, n_values, n_texts) of the JSON objects in column ``body``.

    Names are joined by dots, and ``[]`` stands for the elements of a list. The outermost object
    has no row. Texts that aren't valid JSON are left out, as are those that repeat a name inside one object.

    The texts are opened one level at a time, all of them at once; each level is stored, so
    the work grows with the size of the texts and not with their depth.
    """
    level = cut_lineage(texts.select(F.col(group).alias("group"), F.monotonically_increasing_id().alias("text"),
                                     F.lit(None).cast("string").alias("field"), F.lit("object").alias("json_type"),
                                     F.try_parse_json(body).alias("value")).where(F.col("value").isNotNull()))
    tvf, counts = texts.sparkSession.tvf, None
    while not (nested := level.where(F.col("json_type").isin("object", "array"))).isEmpty():
        inner = nested.withColumnsRenamed({"value": "outer", "json_type": "outer_type"}).lateralJoin(
            tvf.variant_explode(F.col("outer").outer()))
        name = F.when(F.col("outer_type") == "array", F.concat("field", F.lit("[]"))).otherwise(F.concat_ws(".", "field", "key"))
        level = cut_lineage(inner.select("group", "text", name.alias("field"), _json_type(F.col("value")).alias("json_type"), "value"))
        # A name with a dot can look like a deeper field, so texts are counted only at the end.
        here = level.groupBy("group", "text", "field", "json_type").agg(F.count(F.lit(1)).alias("n"))
        counts = here if counts is None else counts.unionByName(here)
    if counts is None:
        counts = level.select("group", "text", "field", "json_type", F.lit(0).cast("long").alias("n"))
    per_text = counts.groupBy("group", "text", "field", "json_type").agg(F.sum("n").alias("n"))
    return (per_text.groupBy(F.col("group").alias(group), "field", "json_type")
            .agg(F.sum("n").alias("n_values"), F.count(F.lit(1)).alias("n_texts")))
