"""Reference SQL (DuckDB) for the like jobs, over views named like the tables."""

# Counted toggles (one per event, with a venue) and the final like state of every touched pair.
_STATE = """
t AS (SELECT DISTINCT event_id, userId, buildingId, ts FROM like_toggles WHERE buildingId IS NOT NULL),
cnt AS (SELECT userId, buildingId, count(*) AS n FROM t GROUP BY ALL),
init AS (SELECT DISTINCT userId, buildingId FROM building_likes),
final AS (
  SELECT coalesce(i.userId, c.userId) AS userId, coalesce(i.buildingId, c.buildingId) AS buildingId
  FROM init i FULL JOIN cnt c ON i.userId = c.userId AND i.buildingId = c.buildingId
  WHERE ((CASE WHEN i.userId IS NOT NULL THEN 1 ELSE 0 END) + coalesce(c.n, 0)) % 2 = 1
)"""

APPLY_LIKE_TOGGLES_SQL = f"WITH {_STATE} SELECT userId, buildingId FROM final"

LIKES_AFTER_TOGGLES_SQL = f"WITH {_STATE} SELECT buildingId, count(*) AS likes FROM final GROUP BY buildingId"

TOP_LIKED_BUILDINGS_SQL = f"""
WITH {_STATE},
counts AS (SELECT buildingId, count(*) AS likes FROM final GROUP BY buildingId),
named AS (SELECT c.buildingId, b.name, c.likes FROM counts c JOIN buildings b ON b._id = c.buildingId)
SELECT CAST(row_number() OVER (ORDER BY likes DESC, buildingId) AS INTEGER) AS rank, buildingId, name, likes
FROM named ORDER BY likes DESC, buildingId LIMIT 10
"""

LIKED_BUILDINGS_AFTER_TOGGLES_SQL = f"""
WITH {_STATE},
lists AS (SELECT userId, list(buildingId ORDER BY buildingId) AS buildingIdList FROM final GROUP BY userId)
SELECT u._id AS userId, l.buildingIdList FROM users u LEFT JOIN lists l ON l.userId = u._id
"""

LIKED_BUILDINGS_PER_USER_SQL = """
WITH lists AS (SELECT userId, list(buildingId ORDER BY buildingId) AS buildingIdList FROM building_likes GROUP BY userId)
SELECT u._id AS userId, l.buildingIdList FROM users u LEFT JOIN lists l ON l.userId = u._id
"""

LIKES_PER_BUILDING_SQL = "SELECT buildingId, count(*) AS likes FROM building_likes GROUP BY buildingId"

LIKE_STATUS_PAIRS_SQL = """
WITH pairs AS (SELECT DISTINCT userId, buildingId FROM like_toggles WHERE buildingId IS NOT NULL)
SELECT p.userId, p.buildingId,
       (SELECT count(*) FROM building_likes l WHERE l.userId = p.userId AND l.buildingId = p.buildingId) AS count
FROM pairs p
"""

TOGGLE_HISTORY_SQL = f"""
WITH {_STATE},
stepped AS (
  SELECT t.event_id, t.userId, t.buildingId, t.ts,
         CAST(row_number() OVER (PARTITION BY t.userId, t.buildingId ORDER BY t.ts, t.event_id) AS INTEGER) AS step,
         CASE WHEN EXISTS (SELECT 1 FROM init i WHERE i.userId = t.userId AND i.buildingId = t.buildingId)
              THEN 1 ELSE 0 END AS initial
  FROM t
)
SELECT event_id, userId, buildingId, ts, step, CAST((initial + step) % 2 AS INTEGER) AS state FROM stepped
"""

DEDUP_LIKE_TOGGLES_SQL = "SELECT DISTINCT event_id, ts, received_at, userId, buildingId FROM like_toggles"

VENUE_DASHBOARD_SQL = f"""
WITH {_STATE}
SELECT b._id, b.name,
       (SELECT count(*) FROM popups p WHERE p.buildingId = b._id) AS popups,
       (SELECT count(*) FROM final f WHERE f.buildingId = b._id) AS likes,
       (SELECT count(*) FROM inquiries q WHERE q.buildingId = b._id) AS inquiries
FROM buildings b
"""

STREAM_LIKES_PER_BUILDING_SQL = f"""
WITH {_STATE},
touched AS (SELECT DISTINCT buildingId FROM building_likes UNION SELECT DISTINCT buildingId FROM t)
SELECT x.buildingId, (SELECT count(*) FROM final f WHERE f.buildingId = x.buildingId) AS likes FROM touched x
"""

HOURLY_TOGGLE_ACTIVITY_SQL = f"""
WITH {_STATE}
SELECT buildingId, date_trunc('hour', ts) AS window_start, count(*) AS presses FROM t GROUP BY ALL
"""

ALSO_LIKED_VENUES_SQL = f"""
WITH {_STATE},
known AS (SELECT * FROM final WHERE buildingId IN (SELECT _id FROM buildings)),
sizes AS (SELECT buildingId, count(*) AS n FROM known GROUP BY buildingId),
pairs AS (SELECT a.buildingId AS _id, b.buildingId AS similar_id, count(*) AS common
          FROM known a JOIN known b ON a.userId = b.userId AND a.buildingId <> b.buildingId GROUP BY ALL HAVING count(*) >= 2),
scored AS (SELECT p.*, common / (s.n + t.n - common) AS similarity
           FROM pairs p JOIN sizes s ON s.buildingId = _id JOIN sizes t ON t.buildingId = similar_id)
SELECT _id, row_number() OVER (PARTITION BY _id ORDER BY similarity DESC, common DESC, similar_id) AS rank,
       similar_id, common, similarity
FROM scored QUALIFY rank <= 10
"""
