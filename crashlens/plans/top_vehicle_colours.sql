-- The ten most frequent colour codes, 'NA' and NULL dropped.
WITH u AS (SELECT DISTINCT * FROM crash_units)
SELECT VEH_COLOR_ID, CAST(count(*) AS BIGINT) AS units FROM u
WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
GROUP BY VEH_COLOR_ID
ORDER BY units DESC, VEH_COLOR_ID ASC
LIMIT 10
