"""Past versions of venues, recovered from the edits in the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.operators.changes import building_edit_values
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import BUILDING_SCALARS

SLICE = 100_000  # log positions whose edits of one venue are numbered in one task


def venue_versions(classified: DataFrame, buildings: DataFrame) -> DataFrame:
    """Version 0 (the venue as stored) and one more per accepted edit, in order of ``seq``.

    Edits are numbered within slices of the log; a table with one row per
    venue and slice carries the count of earlier edits and the next slice's
    first one, so a venue with very many edits is spread over many tasks.
    """
    accepted = rq.accepted(classified, rq.EDIT_BUILDING)
    edits = (building_edit_values(accepted, "ts").join(buildings.select("_id"), "_id", "left_semi")
             .withColumn("slice", F.floor(F.col("seq") / SLICE)))
    slices = edits.groupBy("_id", "slice").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"))
    by_slice = Window.partitionBy("_id").orderBy("slice")
    slices = slices.select("_id", "slice", F.lead("first").over(by_slice).alias("next_first"),
                           (F.sum("n").over(by_slice) - F.col("n")).alias("earlier"))
    by_seq = Window.partitionBy("_id", "slice").orderBy("seq")
    edited = (edits.join(slices, ["_id", "slice"])
              .withColumn("version", (F.col("earlier") + F.row_number().over(by_seq)).cast("int"))
              .withColumn("next_seq", F.coalesce(F.lead("seq").over(by_seq), F.col("next_first")))
              .withColumnRenamed("ts", "edited_at"))
    stored = (buildings.join(edits.groupBy("_id").agg(F.min("seq").alias("next_seq")), "_id", "left")
              .withColumns({"version": F.lit(0), "seq": F.lit(None).cast("long"),
                            "edited_at": F.lit(None).cast("timestamp")}))
    columns = ["_id", "version", "seq", "edited_at", "next_seq", *BUILDING_SCALARS]
    return stored.select(*columns).unionByName(edited.select(*columns))
