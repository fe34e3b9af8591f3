"""JSON export that keeps NULL fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def to_json_text(df: DataFrame) -> F.Column:
    """Each row as one JSON object; NULL values are written as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def export_json_lines(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` as a JSON-lines folder; return ``(key, json)`` with each line as written."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    key_type = df.schema[key].dataType.simpleString()
    lines = df.sparkSession.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").cast(key_type).alias(key), F.col("value").alias("json"))
