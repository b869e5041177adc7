-- Per make (NULL and 'NA' left out) over distinct unit rows: injuries plus deaths, unreadable counters as 0.
WITH u AS (SELECT DISTINCT * FROM crash_units)
SELECT VEH_MAKE_ID,
       CAST(sum(coalesce(CASE WHEN regexp_full_match(trim(TOT_INJRY_CNT), '[0-9]+') THEN TRY_CAST(trim(TOT_INJRY_CNT) AS BIGINT) END, 0)
              + coalesce(CASE WHEN regexp_full_match(trim(DEATH_CNT), '[0-9]+') THEN TRY_CAST(trim(DEATH_CNT) AS BIGINT) END, 0)) AS BIGINT) AS TOT_CASUALTIES
FROM u WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
GROUP BY VEH_MAKE_ID
