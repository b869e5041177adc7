-- Clean person-unit pairs of the same crash with a police motorcycle, per ethnicity.
WITH p AS (SELECT DISTINCT * FROM crash_persons),
u AS (SELECT DISTINCT * FROM crash_units)
SELECT p.PRSN_ETHNICITY_ID, CAST(count(*) AS BIGINT) AS pairs
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID
WHERE u.VEH_BODY_STYL_ID = 'POLICE MOTORCYCLE' GROUP BY 1
