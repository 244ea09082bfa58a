"""Which fields the feed's JSON objects have, and with which types.

Spark writes the schema of each line as text.  Millions of lines share a few
schemas, so lines are counted per schema first, and only the different schemas
are taken apart into fields.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.json_lines import with_doc
from tagtally.functions.shipping import ship_with_tasks
from tagtally.operators.feed import once_per_line

ship_with_tasks(__name__)

# Names of JSON types by the SQL types that Spark gives their values.
JSON_TYPES = {"STRING": "string", "BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number", "BOOLEAN": "boolean",
              "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
# "key: TYPE", the key in backquotes where needed; or a type alone, as of array entries; or the end of a nested type.
_PART = re.compile(r"(?:(`(?:[^`]|``)*`|\w+): )?([A-Z]+)(?:\([\d,]+\))?(<?)|>")


def schema_fields(schema: str) -> list[tuple[str, str]]:
    """``path, type`` of each field in the schema text of an object, except those inside arrays.

    A path is every key from the top down after a '/'; in keys, '~' is written '~0' and '/' is written '~1'.
    """
    fields, parents = [], []
    for key, kind, opens in _PART.findall(schema):
        if not kind:
            parents.pop()
            continue
        path = "" if not parents else None
        if key and parents[-1] is not None:
            name = key[1:-1].replace("``", "`") if key[0] == "`" else key
            path = parents[-1] + "/" + name.replace("~", "~0").replace("/", "~1")
            fields.append((path, JSON_TYPES[kind]))
        if opens:
            parents.append(path if kind == "OBJECT" else None)
    return fields


def schema_profile(feed: DataFrame) -> DataFrame:
    """``path, type, lines, first_arrival, last_arrival`` of all fields in lines that are one strict JSON object."""
    @F.pandas_udf("array<struct<path:string,type:string>>")
    def fields(schemas: pd.Series) -> pd.Series:
        return schemas.map(lambda schema: [{"path": path, "type": kind} for path, kind in schema_fields(schema)])

    schemas = with_doc(feed).select("line_id", "arrival_ts", F.schema_of_variant("doc").alias("schema"))
    lines = once_per_line(schemas.where(F.col("schema").startswith("OBJECT<")))
    per_schema = lines.groupBy("schema").agg(F.count(F.lit(1)).alias("lines"), F.min("arrival_ts").alias("first_arrival"),
                                             F.max("arrival_ts").alias("last_arrival"))
    return (per_schema.select("lines", "first_arrival", "last_arrival", F.inline(fields("schema")))
            .groupBy("path", "type").agg(F.sum("lines").alias("lines"), F.min("first_arrival").alias("first_arrival"),
                                         F.max("last_arrival").alias("last_arrival")))
