-- Clean persons killed per hour (0-23) of an H:MM, HH:MM or HH:MM:SS death time, NULL otherwise.
WITH p AS (SELECT DISTINCT * FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED'),
h AS (
  SELECT CASE WHEN regexp_full_match(PRSN_DEATH_TIME, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
              THEN CAST(split_part(PRSN_DEATH_TIME, ':', 1) AS INTEGER) END AS hr
  FROM p
)
SELECT CASE WHEN hr <= 23 THEN hr END AS hour, CAST(count(*) AS BIGINT) AS deaths FROM h GROUP BY 1
