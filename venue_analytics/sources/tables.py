"""Explicit schemas for every catalogue table and typed readers.

Tables are Parquet files or folders named ``<table>.parquet`` under a data
folder.  Reading with an explicit schema avoids inference and keeps column
pruning and filter pushdown working at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, B, TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BUILDING_SCALARS = ["name", "address", "coord", "tag", "isours", "cate", "img", "scanUrl"]

SCHEMAS: dict[str, T.StructType] = {
    "buildings": _schema(("_id", L), ("name", S), ("address", S), ("coord", S), ("tag", S), ("isours", B),
                         ("cate", S), ("img", S), ("scanUrl", S), ("popups", S)),
    "popups": _schema(("_id", L), ("name", S), ("date", S), ("type", S), ("keyword", S), ("buildingId", L)),
    "users": _schema(("_id", L), ("name", S), ("email", S), ("img", S), ("phone", S), ("sex", S), ("age", S),
                     ("role", S), ("nickname", S), ("company", S), ("brand", S), ("tag", S), ("description", S)),
    "building_likes": _schema(("userId", L), ("buildingId", L)),
    "like_toggles": _schema(("event_id", L), ("ts", TS), ("received_at", TS), ("userId", L), ("buildingId", L)),
    "inquiries": _schema(("_id", L), ("buildingId", L), ("userId", L), ("name", S), ("phone", S), ("email", S),
                         ("company", S), ("date1", S), ("date2", S), ("budget", S), ("reason", S),
                         ("enterpath", S), ("size", S), ("areaList", S), ("requests", S), ("addedDate", TS)),
    "carousels": _schema(("_id", L), ("pageType", S), ("carouselType", S), ("contentType", S), ("contentId", L)),
    "magazines": _schema(("_id", L), ("title", S), ("cate", S), ("date", S), ("writer", S), ("img", S)),
    "magazine_details": _schema(("magazineId", L), ("contentHTML", S)),
    "requests": _schema(("seq", L), ("ts", TS), ("route", S), ("userId", L), ("body", S),
                        ("files", T.ArrayType(S, True))),
    "uploaded_images": _schema(("_id", L), ("path", S), ("bytes", T.BinaryType())),
    "parcel_register": _schema(("road_address", S), ("sigunguCd", S), ("bjdongCd", S), ("bun", S), ("ji", S),
                               ("record", S)),
    "area_feed": _schema(("seq", L), ("area", S), ("xml", S)),
}

INQUIRY_TEXT_FIELDS = ["name", "phone", "email", "company", "date1", "date2", "budget", "reason", "enterpath",
                       "size", "areaList", "requests"]


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one catalogue table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the declared column order and types of ``table``."""
    schema = SCHEMAS[table]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
