"""Catalog lists: the catalog service's JSON arrays of all products or sellers, one list per fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.numbers import integer_numeral
from bazaar.sources.messages import json_text, with_marked_values


def read_catalog_lists(lists: DataFrame, feed: T.StructType) -> DataFrame:
    """Rows of a feed table from lists (``fetched_at``, ``body``), one for every object in a list.

    Text is kept exactly and a number in a text field as it was written
    (19.90, not 19.9); a whole number may also come as text. Missing fields and
    those of another JSON type are null. Elements that are no objects are left
    out, and a body that is no array has none. Lists are parsed in parallel,
    each by one task: a list is the answer to one request, so it is far smaller
    than what a task can hold.
    """
    fields = [f for f in feed.fields if f.name != "fetched_at"]
    elements = F.from_json(with_marked_values(F.col("body")), "array<string>")
    objects = lists.select("fetched_at", F.explode(elements).alias("text")).filter(F.col("text").startswith("{"))
    parsed = objects.select("fetched_at", F.inline(F.array(F.struct(
        F.from_json("text", T.StructType([T.StructField(f.name, T.StringType()) for f in fields])).alias("item")))))
    values = [json_text(F.col("item")[f.name]) for f in fields]
    return parsed.select(*((integer_numeral(v) if isinstance(f.dataType, T.IntegerType) else v).alias(f.name)
                           for f, v in zip(fields, values, strict=True)), "fetched_at")
