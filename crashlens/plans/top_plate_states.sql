-- The 25 most frequent plate states that are not whole numbers (NULL and 'NA' kept).
WITH u AS (SELECT DISTINCT * FROM crash_units)
SELECT VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS units FROM u
WHERE NOT coalesce(regexp_full_match(trim(VEH_LIC_STATE_ID), '[0-9]+'), false)
GROUP BY VEH_LIC_STATE_ID
ORDER BY units DESC, VEH_LIC_STATE_ID ASC NULLS LAST
LIMIT 25
