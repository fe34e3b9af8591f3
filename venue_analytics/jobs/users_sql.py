"""Reference SQL (DuckDB) for the account jobs, over views named like the tables."""

REMOVE_USER_ACCOUNTS_SQL = """
SELECT u._id FROM users u
WHERE u._id <> 1 AND u._id IN (SELECT userId FROM requests WHERE route = 'GET /user/remove' AND userId IS NOT NULL)
"""

NICKNAME_AVAILABILITY_SQL = """
WITH asks AS (
  SELECT DISTINCT seq, json_extract_string(body, '$.nickname') AS nickname FROM requests
  WHERE route = 'GET /user/nickname_check' AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT seq, nickname,
       NOT EXISTS (SELECT 1 FROM users u WHERE lower(u.nickname) = lower(a.nickname)) AS is_valid
FROM asks a WHERE nickname IS NOT NULL
"""

SYNTHETIC_EMAIL_COLLISIONS_SQL = """
WITH logins AS (
  SELECT DISTINCT seq, json_extract_string(body, '$.properties.nickname') AS nick,
         json_extract_string(body, '$.properties.profile_image') AS img
  FROM requests
  WHERE route = 'GET /oauth/callback' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.provider') = 'kakao' AND json_type(body, '$.properties') = 'OBJECT'
)
SELECT lower(nick || '@naver.com') AS email, count(*) AS logins, count(DISTINCT img) AS images
FROM logins WHERE nick IS NOT NULL GROUP BY 1 HAVING count(DISTINCT img) >= 2
"""

USER_RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT userId, CAST(date_trunc('month', ts) AS DATE) AS month
  FROM (SELECT userId, ts FROM like_toggles UNION ALL SELECT userId, ts FROM requests) WHERE userId IS NOT NULL
),
first AS (SELECT userId, min(month) AS cohort_month FROM active GROUP BY userId)
SELECT cohort_month, month AS active_month, count(*) AS users FROM active JOIN first USING (userId) GROUP BY ALL
"""

USER_VISITS_SQL = """
WITH presses AS (SELECT DISTINCT event_id, userId, ts FROM like_toggles),
calls AS (SELECT DISTINCT seq, userId, ts, route FROM requests WHERE userId IS NOT NULL),
activities AS (
  SELECT userId, ts AS moment, 1 AS p, 0 AS r, 0 AS i FROM presses
  UNION ALL SELECT userId, ts, 0, 1, CASE WHEN route = 'POST /contact' THEN 1 ELSE 0 END FROM calls
  UNION ALL SELECT userId, addedDate, 0, 0, 1 FROM inquiries
),
marked AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY userId ORDER BY moment) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM activities
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY userId ORDER BY moment) AS visit FROM marked)
SELECT userId, min(moment) AS started_at, max(moment) AS ended_at, sum(p) AS presses, sum(r) AS requests, sum(i) AS inquiries
FROM numbered GROUP BY userId, visit
"""
