WITH u AS (SELECT DISTINCT * FROM crash_units),
p AS (SELECT DISTINCT * FROM crash_persons),
pairs AS (
  SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS count
  FROM u JOIN p USING (CRASH_ID)
  WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY ALL)
SELECT *, CAST(row_number() OVER (
  PARTITION BY VEH_BODY_STYL_ID ORDER BY count DESC, PRSN_ETHNICITY_ID) AS INTEGER) AS row_number
FROM pairs
