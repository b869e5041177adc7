-- Number of clean motorcycle-type unit rows.
WITH u AS (SELECT DISTINCT * FROM crash_units)
SELECT CAST(count(*) AS BIGINT) AS units FROM u WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
