-- Per crash with unit rows: clean units, persons and charges, and summed deaths and injuries (unreadable as 0).
WITH u AS (SELECT DISTINCT * FROM crash_units),
p AS (SELECT DISTINCT * FROM crash_persons),
c AS (SELECT DISTINCT * FROM crash_charges),
pu AS (
  SELECT CRASH_ID, CAST(count(*) AS BIGINT) AS units,
    CAST(sum(coalesce(CASE WHEN regexp_full_match(trim(DEATH_CNT), '[0-9]+') THEN TRY_CAST(trim(DEATH_CNT) AS BIGINT) END, 0)) AS BIGINT) AS deaths,
    CAST(sum(coalesce(CASE WHEN regexp_full_match(trim(TOT_INJRY_CNT), '[0-9]+') THEN TRY_CAST(trim(TOT_INJRY_CNT) AS BIGINT) END, 0)) AS BIGINT) AS injuries
  FROM u GROUP BY CRASH_ID
),
pp AS (SELECT CRASH_ID, count(*) AS n FROM p GROUP BY CRASH_ID),
pc AS (SELECT CRASH_ID, count(*) AS n FROM c GROUP BY CRASH_ID)
SELECT pu.CRASH_ID, pu.units, CAST(coalesce(pp.n, 0) AS BIGINT) AS persons, CAST(coalesce(pc.n, 0) AS BIGINT) AS charges,
       pu.deaths, pu.injuries
FROM pu LEFT JOIN pp ON pu.CRASH_ID = pp.CRASH_ID LEFT JOIN pc ON pu.CRASH_ID = pc.CRASH_ID
