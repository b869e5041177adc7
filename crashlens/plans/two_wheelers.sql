-- Clean unit rows whose body style contains 'MOTORCYCLE' (case-sensitive).
WITH u AS (SELECT DISTINCT * FROM crash_units)
SELECT * FROM u WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
