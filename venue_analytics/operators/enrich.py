"""Outside lookups: road-address register, building register and population feed.

Address matching is substring containment on whitespace-free text, which is
not an equi-join.  It is turned into one with a gram index: every register
address is indexed by its runs of 1, 2, 4 and 8 characters, each query picks
its rarest run of the longest of these lengths that fits into it, and
candidates are the register rows sharing that run; containment is then
checked exactly.  No query is paired with
the whole register, and a common gram never drives the join when a rarer
one exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.functions.ranking import top_k_per_group
from venue_analytics.functions.text import remove_whitespace
from venue_analytics.operators.content import inquiry_areas

PARCEL_KEY = ["road_address", "sigunguCd", "bjdongCd", "bun", "ji"]
GRAM_LENGTHS = (1, 2, 4, 8)
AREA_RECORD = T.StructType([T.StructField(n, T.StringType()) for n in ("level", "ppl_min", "ppl_max", "at")]
                           + [T.StructField("_corrupt", T.StringType())])
# the names that Spark's XML reader gives to child elements, to text between them and to what it cannot read
_ANY_CONTENT = T.StructType([T.StructField("xs_any", T.ArrayType(T.StringType())), T.StructField("_VALUE", T.StringType()),
                             T.StructField("_corrupt", T.StringType())])


def _grams(text: Column, n: int) -> Column:
    """All substrings of length ``n`` (positions 1..len-n+1); empty when the text is shorter."""
    grams = F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n))
    return F.when(F.length(text) >= n, grams).otherwise(F.array().cast("array<string>"))


def _query_grams(text: Column) -> Column:
    n = F.lit(GRAM_LENGTHS[0])
    for length in GRAM_LENGTHS[1:]:
        n = F.when(F.length(text) >= length, F.lit(length)).otherwise(n)
    return F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n))


def address_hits(queries: DataFrame, register: DataFrame) -> DataFrame:
    """Distinct (query, parcel) pairs where the parcel's address contains the query, spaces ignored.

    ``queries`` has a column ``query``; matching is case-sensitive, with no
    Unicode normalisation.
    """
    parcels = register.select(*PARCEL_KEY).distinct().withColumn("__r", remove_whitespace("road_address"))
    index = parcels.select("*", F.explode(F.array_distinct(F.concat(*[_grams(F.col("__r"), n) for n in GRAM_LENGTHS])))
                           .alias("gram"))
    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("__freq"))
    q = (queries.withColumn("__q", remove_whitespace("query")).where(F.length("__q") > 0)
         .select("query", "__q", F.explode(F.array_distinct(_query_grams(F.col("__q")))).alias("gram")))
    # a gram absent from the register means the query has no hit: the inner join drops it
    rarest = q.join(freq, "gram").groupBy("query", "__q").agg(
        F.min_by("gram", F.struct("__freq", "gram")).alias("gram"),
        F.count(F.lit(1)).alias("__present"),
        F.first(F.size(F.array_distinct(_query_grams(F.col("__q"))))).alias("__needed"))
    rarest = rarest.where(F.col("__present") == F.col("__needed"))
    candidates = rarest.join(index, "gram").where(F.col("__r").contains(F.col("__q")))
    return candidates.select("query", *PARCEL_KEY)


def address_code_lookup(buildings: DataFrame, register: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` matching parcels per distinct venue address, in code-point order of the five texts."""
    queries = (buildings.select(F.col("address").alias("query")).where(F.col("query").isNotNull())
               .where(F.length(remove_whitespace("query")) > 0).distinct())
    hits = address_hits(queries, register)
    order = [F.col(c).asc() for c in PARCEL_KEY]
    top = top_k_per_group(hits, ["query"], order, k, rank_name="rank", salt_cols=PARCEL_KEY)
    return top.select(F.col("query").alias("address"), F.col("rank").cast("int").alias("rank"), *PARCEL_KEY)


def building_register_enrichment(buildings: DataFrame, register: DataFrame) -> DataFrame:
    """Register records of each venue's first address hit (least parcel), joined on the four codes."""
    queries = (buildings.select(F.col("address").alias("query")).where(F.col("query").isNotNull())
               .where(F.length(remove_whitespace("query")) > 0).distinct())
    first = address_hits(queries, register).groupBy("query").agg(F.min(F.struct(*PARCEL_KEY)).alias("p"))
    codes = ["sigunguCd", "bjdongCd", "bun", "ji"]
    first = first.select(F.col("query").alias("address"), *[F.col("p")[c].alias(c) for c in codes])
    per_building = buildings.select("_id", "address").join(first, "address")
    return per_building.join(register.select(*codes, "record"), codes).select("_id", *codes, "record")


def is_well_formed(xml: Column) -> Column:
    """Whether a text is one whole XML element, with at most a declaration and comments around it.

    Spark's reader stops after the first element, so the text is read as the
    content of another one, in which it must be the only child.
    """
    inside = F.concat(F.lit("<whole-text>"), F.regexp_replace(xml, r"\A<\?xml\s[^>]*\?>", ""), F.lit("</whole-text>"))
    read = F.from_xml(inside, _ANY_CONTENT, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    return read["_corrupt"].isNull() & read["_VALUE"].isNull() & (F.size(read["xs_any"]) == 1)


def parse_area_record(xml: Column) -> Column:
    """The feed record's level, population range and time; all NULL when the XML is not well-formed."""
    return F.when(is_well_formed(xml), F.from_xml(xml, AREA_RECORD, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}))


def area_population_lookup(inquiries: DataFrame, feed: DataFrame, k: int = 5) -> DataFrame:
    """For each area named in inquiries, the first ``k`` feed records by seq (whitespace-insensitive names)."""
    areas = inquiry_areas(inquiries).select("area").distinct().withColumn("__key", remove_whitespace("area"))
    keyed = feed.withColumn("__key", remove_whitespace("area"))
    wanted = keyed.join(areas.select("__key").distinct(), "__key", "left_semi")
    top = top_k_per_group(wanted, ["__key"], [F.col("seq").asc()], k, rank_name="rank", salt_cols=["seq"])
    rec = parse_area_record(F.col("xml"))
    top = top.withColumn("__rec", rec)
    ok = F.col("__rec").isNotNull() & F.col("__rec._corrupt").isNull()
    parsed = top.select(
        "__key", F.col("rank").cast("int").alias("rank"), "seq",
        F.when(ok, F.col("__rec.level")).alias("level"),
        F.when(ok, F.col("__rec.ppl_min").try_cast("long")).alias("ppl_min"),
        F.when(ok, F.col("__rec.ppl_max").try_cast("long")).alias("ppl_max"),
        F.when(ok, F.col("__rec.at")).alias("at"))
    return areas.join(parsed, "__key", "left").select("area", "rank", "seq", "level", "ppl_min", "ppl_max", "at")
