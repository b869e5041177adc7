-- Per body style, the ethnicity with most person-unit pairs of the same unit, with the count.
WITH p AS (SELECT DISTINCT * FROM crash_persons),
u AS (SELECT DISTINCT * FROM crash_units),
pairs AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, CAST(count(*) AS BIGINT) AS count
  FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID IS NOT NULL
    AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID IS NOT NULL AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count DESC, PRSN_ETHNICITY_ID) AS r FROM pairs)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count FROM ranked WHERE r = 1
