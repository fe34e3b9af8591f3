"""Reference SQL (DuckDB) for the catalogue jobs, over views named like the tables.

Written in the unnest-and-group shape, independent of the array functions
the Spark jobs use, so each is a separate statement of what the job returns.
"""

# A period token (text) to a date: yy.m.d with a real day, 70-99 -> 19yy, 00-69 -> 20yy.
TOKEN = ("(CASE WHEN regexp_full_match(trim({t}), '[0-9]{{2}}\\.[0-9]{{1,2}}\\.[0-9]{{1,2}}') "
          "THEN CAST(try_strptime((CASE WHEN left(trim({t}), 2) >= '70' THEN '19' ELSE '20' END) || trim({t}), "
          "'%Y.%m.%d') AS DATE) END)")


def period_start_sql(col: str) -> str:
    return TOKEN.format(t=f"split_part({col}, ' - ', 1)")


def period_end_sql(col: str) -> str:
    return TOKEN.format(t=f"string_split({col}, ' - ')[-1]")


# Stored pop-up arrays unnested: one row per element with its 1-based ordinal.
_STORED = f"""
parsed AS (
  SELECT *, CASE WHEN json_valid(popups) AND json_type(popups) = 'ARRAY' THEN popups END AS arr
  FROM buildings
),
elems AS (
  SELECT p._id, CAST(e.key AS INTEGER) + 1 AS ordinal,
         json_extract_string(e.value, '$.name') AS name, json_extract_string(e.value, '$.date') AS date,
         json_extract_string(e.value, '$.type') AS type, json_extract_string(e.value, '$.keyword') AS keyword
  FROM parsed p, json_each(p.arr) e
),
dated AS (
  SELECT *, {period_start_sql('date')} AS s, {period_end_sql('date')} AS e FROM elems
),
summary AS (
  SELECT p._id, p.name, p.cate, p.address, p.isours, min(d.s) AS earliest_start_date, max(d.e) AS latest_end_date,
         CAST(json_array_length(p.arr) AS INTEGER) AS popups_count
  FROM parsed p LEFT JOIN dated d ON d._id = p._id
  GROUP BY p._id, p.name, p.cate, p.address, p.isours, p.arr
)"""

CURRENT_OWN_VENUES_PAGE_SQL = f"""
WITH {_STORED},
kept AS (SELECT * FROM summary WHERE isours AND latest_end_date > DATE '2024-07-15'),
ordered AS (
  SELECT CAST(row_number() OVER (ORDER BY earliest_start_date DESC NULLS LAST, _id) AS INTEGER) AS position, *
  FROM kept
)
SELECT position, _id, name, earliest_start_date, latest_end_date, popups_count,
       (SELECT count(*) FROM kept) AS total
FROM ordered WHERE position <= 10
"""

CURRENT_POPULAR_VENUES_SQL = f"""
WITH {_STORED},
kept AS (SELECT * FROM summary WHERE latest_end_date > DATE '2024-07-15'),
ordered AS (
  SELECT CAST(row_number() OVER (ORDER BY popups_count DESC NULLS LAST, _id) AS INTEGER) AS position, *
  FROM kept
)
SELECT position, _id, name, earliest_start_date, latest_end_date, popups_count,
       (SELECT count(*) FROM kept) AS total
FROM ordered WHERE position <= 10
"""

ADDRESS_SEARCH_SQL = f"""
WITH {_STORED}
SELECT CAST(row_number() OVER (ORDER BY earliest_start_date DESC NULLS LAST, _id) AS INTEGER) AS position,
       _id, name, earliest_start_date, latest_end_date, popups_count
FROM summary WHERE replace(address, ' ', '') ILIKE '%성동구%'
"""

NAME_SEARCH_SQL = f"""
WITH {_STORED}
SELECT CAST(row_number() OVER (ORDER BY earliest_start_date DESC NULLS LAST, _id) AS INTEGER) AS position,
       _id, name, earliest_start_date, latest_end_date, popups_count
FROM summary WHERE replace(name, ' ', '') ILIKE '%h_ll%'
"""

POPUP_NAME_SEARCH_SQL = f"""
WITH {_STORED},
hits AS (
  SELECT d._id, min(d.s) AS earliest_start_date, max(d.e) AS latest_end_date
  FROM dated d WHERE replace(d.name, ' ', '') ILIKE '%mellow%' GROUP BY d._id
)
SELECT CAST(row_number() OVER (ORDER BY s.popups_count DESC NULLS LAST, s._id) AS INTEGER) AS position,
       s._id, s.name, h.earliest_start_date, h.latest_end_date, s.popups_count
FROM hits h JOIN summary s ON s._id = h._id
"""

CATEGORY_PAGE_WITH_TOTAL_SQL = f"""
WITH {_STORED},
kept AS (SELECT * FROM summary WHERE cate = 'F&B'),
ordered AS (
  SELECT CAST(row_number() OVER (ORDER BY earliest_start_date DESC NULLS LAST, _id) AS INTEGER) AS position, *
  FROM kept
),
page AS (SELECT position, _id, earliest_start_date FROM ordered WHERE position BETWEEN 41 AND 60)
SELECT p.position, p._id, p.earliest_start_date, t.total
FROM (SELECT count(*) AS total FROM kept) t LEFT JOIN page p ON true
"""

VENUE_RANKING_NEWEST_SQL = f"""
WITH {_STORED}
SELECT CAST(row_number() OVER (ORDER BY earliest_start_date DESC NULLS LAST, _id) AS INTEGER) AS position,
       _id, earliest_start_date
FROM summary
"""

VENUE_RANKING_POPULAR_SQL = f"""
WITH {_STORED}
SELECT CAST(row_number() OVER (ORDER BY popups_count DESC NULLS LAST, _id) AS INTEGER) AS position,
       _id, popups_count
FROM summary
"""

BUILDING_INFOS_SQL = f"""
WITH {_STORED}
SELECT b._id, b.name, b.address, b.coord, b.tag, b.isours, b.cate, b.img, b.scanUrl, b.popups,
       s.latest_end_date
FROM buildings b JOIN summary s ON s._id = b._id
"""

UNNEST_POPUPS_SQL = f"""
WITH {_STORED}
SELECT p._id, e.ordinal, e.name, e.date, e.type, e.keyword
FROM parsed p LEFT JOIN elems e ON e._id = p._id
"""

POPUP_PERIODS_SQL = f"""
SELECT _id, buildingId, {period_start_sql('date')} AS start_date, {period_end_sql('date')} AS end_date FROM popups
"""

POPUP_TABLE_SUMMARY_SQL = f"""
SELECT b._id, count(p._id) AS popups, min({period_start_sql('p.date')}) AS earliest_start,
       max({period_end_sql('p.date')}) AS latest_end
FROM buildings b LEFT JOIN popups p ON p.buildingId = b._id
GROUP BY b._id
"""

ORPHAN_POPUPS_SQL = """
SELECT p._id, p.buildingId,
       CASE WHEN p.buildingId IS NULL THEN 'no_building_id' ELSE 'unknown_building' END AS reason
FROM popups p
WHERE p.buildingId IS NULL OR NOT EXISTS (SELECT 1 FROM buildings b WHERE b._id = p.buildingId)
"""

OVERLAPPING_POPUPS_SQL = f"""
WITH counted AS (
  SELECT _id, buildingId, {period_start_sql('date')} AS s, {period_end_sql('date')} AS e FROM popups WHERE buildingId IS NOT NULL
),
valid AS (SELECT * FROM counted WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e),
pairs AS (
  SELECT a.buildingId, count(*) AS overlapping_pairs
  FROM valid a JOIN valid b ON a.buildingId = b.buildingId AND a._id < b._id AND a.s <= b.e AND b.s <= a.e
  GROUP BY a.buildingId
)
SELECT p.buildingId, (SELECT count(*) FROM valid v WHERE v.buildingId = p.buildingId) AS popups,
       p.overlapping_pairs
FROM pairs p
"""

CATEGORY_FACET_COUNTS_SQL = """
SELECT cate, count(*) AS buildings FROM buildings WHERE replace(address, ' ', '') ILIKE '%성동구%' GROUP BY cate
"""

POPUP_KEYWORD_COUNTS_SQL = """
WITH parts AS (
  SELECT DISTINCT _id, trim(k, ' ') AS keyword FROM popups, unnest(string_split(keyword, ',')) AS u(k)
  WHERE keyword IS NOT NULL
)
SELECT keyword, count(*) AS popups FROM parts WHERE keyword <> '' GROUP BY keyword
"""

NEST_POPUPS_SQL = """
SELECT b._id,
       (SELECT list({'name': p.name, 'date': p.date, 'type': p.type, 'keyword': p.keyword} ORDER BY p._id)
        FROM popups p WHERE p.buildingId = b._id) AS popups
FROM buildings b
"""

STORED_POPUP_DRIFT_SQL = f"""
WITH {_STORED},
s AS (SELECT _id AS bid, name, date, type, keyword, count(*) AS n FROM elems GROUP BY ALL),
c AS (SELECT buildingId AS bid, name, date, type, keyword, count(*) AS n FROM popups
      WHERE buildingId IS NOT NULL GROUP BY ALL),
j AS (
  SELECT coalesce(s.bid, c.bid) AS bid, coalesce(s.n, 0) AS sn, coalesce(c.n, 0) AS cn
  FROM s FULL JOIN c ON s.bid = c.bid AND s.name IS NOT DISTINCT FROM c.name
    AND s.date IS NOT DISTINCT FROM c.date AND s.type IS NOT DISTINCT FROM c.type
    AND s.keyword IS NOT DISTINCT FROM c.keyword
),
agg AS (
  SELECT bid AS _id, CAST(sum(sn) AS INTEGER) AS stored_count, CAST(sum(cn) AS INTEGER) AS current_count,
         CAST(sum(greatest(cn - sn, 0)) AS INTEGER) AS missing, CAST(sum(greatest(sn - cn, 0)) AS INTEGER) AS extra
  FROM j GROUP BY bid
)
SELECT * FROM agg WHERE missing + extra > 0 AND _id IN (SELECT _id FROM buildings)
"""

# Whitespace as Unicode defines it (RE2's \s covers ASCII only).
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DUPLICATE_VENUE_SUBMISSIONS_SQL = f"""
WITH keyed AS (
  SELECT _id, lower(regexp_replace(name, '{_WS}', '', 'g')) AS n, lower(regexp_replace(address, '{_WS}', '', 'g')) AS a
  FROM buildings WHERE name IS NOT NULL AND address IS NOT NULL
),
kept AS (SELECT * FROM keyed WHERE a <> ''),
groups AS (SELECT n, a, min(_id) AS canonical_id, count(*) AS group_size FROM kept GROUP BY n, a HAVING count(*) >= 2)
SELECT k._id, g.canonical_id, g.group_size FROM kept k JOIN groups g ON g.n = k.n AND g.a = k.a
"""

POPUP_DURATION_QUANTILES_SQL = f"""
WITH periods AS (
  SELECT buildingId, {period_start_sql('date')} AS s, {period_end_sql('date')} AS e FROM popups WHERE buildingId IS NOT NULL
),
counted AS (
  SELECT b.cate, datediff('day', p.s, p.e) + 1 AS duration
  FROM periods p JOIN buildings b ON b._id = p.buildingId
  WHERE p.s IS NOT NULL AND p.e IS NOT NULL AND p.s <= p.e
),
ranked AS (
  SELECT cate, duration, row_number() OVER (PARTITION BY cate ORDER BY duration) AS rk,
         count(*) OVER (PARTITION BY cate) AS n
  FROM counted
)
SELECT cate, n, CAST(min(duration) FILTER (WHERE rk >= ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(min(duration) FILTER (WHERE rk >= ceil(0.9 * n)) AS INTEGER) AS p90
FROM ranked GROUP BY cate, n
"""

MERGE_DUPLICATE_VENUES_SQL = f"""
WITH keyed AS (
  SELECT _id, lower(regexp_replace(name, '{_WS}', '', 'g')) AS n, lower(regexp_replace(address, '{_WS}', '', 'g')) AS a
  FROM buildings
),
groups AS (SELECT _id, min(_id) OVER (PARTITION BY n, a) AS keep FROM keyed WHERE n IS NOT NULL AND a <> ''),
survivors AS (SELECT keep AS _id, count(*) - 1 AS removed FROM groups GROUP BY keep HAVING count(*) > 1)
SELECT s._id, s.removed,
       (SELECT count(*) FROM popups p JOIN groups g ON g._id = p.buildingId WHERE g.keep = s._id) AS popups,
       (SELECT count(DISTINCT userId) FROM building_likes l JOIN groups g ON g._id = l.buildingId
        WHERE g.keep = s._id) AS likes,
       (SELECT count(*) FROM inquiries q JOIN groups g ON g._id = q.buildingId WHERE g.keep = s._id) AS inquiries,
       (SELECT count(*) FROM carousels c JOIN groups g ON g._id = c.contentId
        WHERE g.keep = s._id AND c.contentType IS DISTINCT FROM 'Magazines') AS slots
FROM survivors s
"""

# Every venue with every other, and their distance.
VENUE_PAIRS = r"""
texts AS (SELECT _id, replace(coord, ' ', '') AS c FROM buildings),
numbers AS (SELECT _id, CAST(split_part(c, ',', 1) AS DOUBLE) AS lat, CAST(split_part(c, ',', 2) AS DOUBLE) AS lon
            FROM texts WHERE regexp_full_match(c, '-?[0-9]+([.][0-9]+)?,-?[0-9]+([.][0-9]+)?')),
venues AS (SELECT * FROM numbers WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pairs AS (SELECT a._id, b._id AS nearby_id, CAST(round(2 * 6371000 * asin(least(1.0, sqrt(
              pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS BIGINT) AS distance_m
          FROM venues a JOIN venues b ON a._id <> b._id)"""

NEARBY_VENUES_SQL = f"""
WITH {VENUE_PAIRS}
SELECT _id, row_number() OVER (PARTITION BY _id ORDER BY distance_m, nearby_id) AS rank, nearby_id, distance_m
FROM pairs QUALIFY rank <= 5
"""
