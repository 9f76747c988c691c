"""Staging JSON lines into typed columns.

``stage_json_auto`` fills each declared column from the JSON key with the same name;
``stage_json_paths`` fills column *i* from JSON path *i*, e.g. ``firstName`` into
``first_name``. Each line is parsed once into a ``VARIANT``; every value is then cast to
its column type with ``try_variant_get`` (a value that does not convert becomes NULL,
keys not asked for are ignored, and a line that is not exactly one JSON object gives NULLs). Keys match case-sensitively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.functions.text import single_json_object
from martkit.sources.files import read_table
from martkit.types import schema


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def stage_json_auto(lines: DataFrame, target: StructType, line_column: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Columns of ``target`` filled from the same-named JSON keys, types coerced."""
    parsed = lines.select(*keep, single_json_object(F.col(line_column)).alias("_v"))
    return parsed.select(
        *keep,
        *[F.try_variant_get(F.col("_v"), _path(f.name), f.dataType.simpleString()).alias(f.name) for f in target.fields],
    )


def stage_json_paths(
    lines: DataFrame, mapping: Sequence[tuple[str, str, str]], line_column: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Columns filled from JSON paths: ``mapping`` holds ``(column, path, type)``."""
    parsed = lines.select(*keep, single_json_object(F.col(line_column)).alias("_v"))
    return parsed.select(*keep, *[F.try_variant_get(F.col("_v"), path, t).alias(c) for c, path, t in mapping])


# Log event fields under their own names, as the activity log declares them.
EVENT_FIELDS = schema(
    "artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, method string, page string, registration double, "
    "sessionId bigint, song string, status int, ts bigint, userAgent string, userId string"
)

# Staging columns of the log events and the JSON path each comes from.
EVENT_PATHS = [
    ("artist", "$.artist", "string"),
    ("auth", "$.auth", "string"),
    ("first_name", "$.firstName", "string"),
    ("gender", "$.gender", "string"),
    ("item_in_session", "$.itemInSession", "int"),
    ("last_name", "$.lastName", "string"),
    ("length", "$.length", "double"),
    ("level", "$.level", "string"),
    ("location", "$.location", "string"),
    ("method", "$.method", "string"),
    ("page", "$.page", "string"),
    ("registration", "$.registration", "double"),
    ("session_id", "$.sessionId", "bigint"),
    ("song", "$.song", "string"),
    ("status", "$.status", "int"),
    ("ts", "$.ts", "bigint"),
    ("user_agent", "$.userAgent", "string"),
    ("user_id", "$.userId", "string"),
]


def stage_events_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every raw log line by key names (one row per distinct file line)."""
    lines = read_table(spark, data_dir, "log_lines").distinct()
    return stage_json_auto(lines, EVENT_FIELDS, keep=["log_file", "line_no"])


def stage_events_by_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every raw log line through the path mapping into snake-case columns."""
    lines = read_table(spark, data_dir, "log_lines").distinct()
    return stage_json_paths(lines, EVENT_PATHS, keep=["log_file", "line_no"])
