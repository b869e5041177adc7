-- Per helmet use: distinct persons on motorcycle-type units and those of them killed.
WITH pairs AS (
  SELECT DISTINCT p.PRSN_HELMET_ID, p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_INJRY_SEV_ID
  FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE contains(u.VEH_BODY_STYL_ID, 'MOTORCYCLE')
),
per_person AS (
  SELECT PRSN_HELMET_ID, CRASH_ID, UNIT_NBR, PRSN_NBR, bool_or(coalesce(PRSN_INJRY_SEV_ID = 'KILLED', false)) AS killed
  FROM pairs GROUP BY 1, 2, 3, 4
)
SELECT PRSN_HELMET_ID, CAST(count(*) AS BIGINT) AS persons, CAST(count(*) FILTER (WHERE killed) AS BIGINT) AS killed
FROM per_person GROUP BY 1
