"""Reference SQL (DuckDB) for the content and lookup jobs, over views named like the tables."""

from venue_analytics.jobs.catalog_sql import TOKEN, VENUE_PAIRS, period_end_sql, period_start_sql

TABLE_SCAN_SQL = "SELECT * FROM inquiries"

INQUIRIES_FOR_USERS_SQL = "SELECT q.* FROM inquiries q WHERE q.userId IN (SELECT _id FROM users)"

BUILDINGS_BY_IDS_SQL = """
SELECT b.* FROM buildings b WHERE b._id IN (SELECT buildingId FROM inquiries WHERE buildingId IS NOT NULL)
"""

MAGAZINE_ARTICLES_SQL = """
SELECT m._id, m.title, m.cate, m.date, m.writer, m.img, d.contentHTML
FROM magazines m LEFT JOIN magazine_details d ON d.magazineId = m._id
"""

INQUIRY_AREA_DEMAND_SQL = """
WITH parts AS (
  SELECT DISTINCT _id, trim(a, ' ') AS area FROM inquiries, unnest(string_split(areaList, ',')) AS u(a)
)
SELECT area, count(*) AS inquiries FROM parts WHERE area NOT IN ('', 'undefined') GROUP BY area
"""

CAROUSEL_CONTENT_SQL = """
SELECT c._id, c.pageType, c.carouselType, c.contentType, c.contentId,
       CASE WHEN b._id IS NOT NULL THEN {'name': b.name, 'address': b.address, 'coord': b.coord, 'tag': b.tag,
            'isours': b.isours, 'cate': b.cate, 'img': b.img, 'scanUrl': b.scanUrl} END AS content
FROM carousels c LEFT JOIN buildings b ON b._id = c.contentId
"""

CAROUSEL_SLOT_BUILDINGS_SQL = """
SELECT * FROM carousels WHERE pageType = 'main' AND carouselType IS NULL AND contentType = 'Buildings'
"""

# Brute force: every distinct (query, parcel) pair is tested for containment.
ADDRESS_CODE_LOOKUP_SQL = r"""
WITH q AS (
  SELECT DISTINCT address FROM buildings
  WHERE address IS NOT NULL AND regexp_replace(address, '\s', '', 'g') <> ''
),
r AS (SELECT DISTINCT road_address, sigunguCd, bjdongCd, bun, ji FROM parcel_register),
hits AS (
  SELECT q.address, r.*,
         row_number() OVER (PARTITION BY q.address ORDER BY r.road_address, r.sigunguCd, r.bjdongCd, r.bun, r.ji) AS rk
  FROM q JOIN r ON contains(regexp_replace(r.road_address, '\s', '', 'g'), regexp_replace(q.address, '\s', '', 'g'))
)
SELECT address, CAST(rk AS INTEGER) AS rank, road_address, sigunguCd, bjdongCd, bun, ji FROM hits WHERE rk <= 10
"""

ARTICLE_BODIES_BY_IDS_SQL = """
SELECT magazineId, contentHTML FROM magazine_details
WHERE magazineId IN (SELECT contentId FROM carousels WHERE contentType = 'Magazines' AND contentId IS NOT NULL)
"""


def _wish(column: str) -> str:
    """A wished date as SQL: the first of the accepted forms that the trimmed text has."""
    t = f"trim({column})"
    return f"""CASE
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d')
      WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN try_strptime({t}, '%Y/%m/%d')
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}월 [0-9]{{1,2}}일')
        THEN try_strptime(strftime(addedDate, '%Y') || ' ' || {t}, '%Y %m월 %d일')
      ELSE {TOKEN.format(t=t)} END::DATE"""


# Every inquiry is compared with every pop-up of its venue.
INQUIRY_DATE_CONFLICTS_SQL = f"""
WITH wishes AS (SELECT _id, buildingId, {_wish('date1')} AS s, {_wish('date2')} AS e FROM inquiries),
booked AS (SELECT buildingId, {period_start_sql('date')} AS s, {period_end_sql('date')} AS e FROM popups)
SELECT w._id, w.buildingId, w.s AS wish_start, w.e AS wish_end,
       CASE WHEN w.buildingId IS NOT NULL AND w.s <= w.e THEN
         (SELECT count(*) FROM booked b
          WHERE b.buildingId = w.buildingId AND b.s <= b.e AND b.s <= w.e AND b.e >= w.s) END AS conflicts
FROM wishes w
"""

INQUIRY_FOLLOWUPS_SQL = """
WITH contacts AS (
  SELECT userId, ts, CASE WHEN json_type(body, '$.buildingId') IN ('BIGINT', 'UBIGINT')
                            OR regexp_full_match(body ->> '$.buildingId', '[0-9]+')
                          THEN TRY_CAST(body ->> '$.buildingId' AS BIGINT) END AS buildingId
  FROM (SELECT userId, ts, CASE WHEN json_valid(body) THEN body END AS body FROM requests WHERE route = 'POST /contact')
  WHERE json_type(body) = 'OBJECT'
)
SELECT buildingId, _id, userId, addedDate, name, phone, email, company FROM inquiries q
WHERE buildingId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM inquiries l WHERE l.userId = q.userId AND l.buildingId = q.buildingId
                  AND (l.addedDate > q.addedDate OR (l.addedDate = q.addedDate AND l._id > q._id)))
  AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.userId = q.userId AND c.buildingId = q.buildingId
                  AND c.ts > q.addedDate)
"""

IMAGE_CONTENT_MANIFEST_SQL = """
SELECT i._id, i.path, sha256(i.bytes) AS content_key, octet_length(i.bytes) AS size,
       min(CASE WHEN i.bytes IS NOT NULL THEN i._id END) OVER (PARTITION BY i.bytes) AS first_id,
       nullif(count(i.bytes) OVER (PARTITION BY i.bytes), 0) AS copies
FROM uploaded_images i
"""

# Every inquiry with conflicts is offered every other venue that has none on its days.
INQUIRY_ALTERNATIVES_SQL = f"""
WITH asked AS ({INQUIRY_DATE_CONFLICTS_SQL}),
booked AS (SELECT buildingId, {period_start_sql('date')} AS s, {period_end_sql('date')} AS e FROM popups),
{VENUE_PAIRS},
free AS (
  SELECT a._id, p.nearby_id AS venue_id, p.distance_m FROM asked a JOIN pairs p ON p._id = a.buildingId
  WHERE a.conflicts >= 1 AND NOT EXISTS (SELECT 1 FROM booked b WHERE b.buildingId = p.nearby_id AND b.s <= b.e
                                         AND b.s <= a.wish_end AND b.e >= a.wish_start)
)
SELECT _id, row_number() OVER (PARTITION BY _id ORDER BY distance_m, venue_id) AS rank, venue_id, distance_m
FROM free QUALIFY rank <= 3
"""
