-- Makes ranked 5th to 14th by injuries plus deaths (a NULL counter makes the unit NULL).
WITH u AS (SELECT DISTINCT * FROM crash_units),
c AS (
  SELECT VEH_MAKE_ID,
         CASE WHEN regexp_full_match(trim(TOT_INJRY_CNT), '[0-9]+') THEN TRY_CAST(trim(TOT_INJRY_CNT) AS BIGINT) END AS inj,
         CASE WHEN regexp_full_match(trim(DEATH_CNT), '[0-9]+') THEN TRY_CAST(trim(DEATH_CNT) AS BIGINT) END AS dth
  FROM u WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
),
totals AS (
  SELECT VEH_MAKE_ID, CAST(sum(inj + dth) AS BIGINT) AS TOT_CASUALTIES FROM c GROUP BY VEH_MAKE_ID
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY TOT_CASUALTIES DESC NULLS LAST, VEH_MAKE_ID ASC) AS pos FROM totals
)
SELECT VEH_MAKE_ID, TOT_CASUALTIES FROM ranked WHERE pos BETWEEN 5 AND 14 ORDER BY pos
