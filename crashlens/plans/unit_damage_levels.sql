-- Clean units per highest 'DAMAGED n' level (1 to 7) of their two damage texts.
WITH u AS (SELECT DISTINCT * FROM crash_units),
lv AS (
  SELECT CASE WHEN regexp_matches(VEH_DMAG_SCL_1_ID, '^DAMAGED [1-7]') THEN CAST(substr(VEH_DMAG_SCL_1_ID, 9, 1) AS INTEGER) END AS a,
         CASE WHEN regexp_matches(VEH_DMAG_SCL_2_ID, '^DAMAGED [1-7]') THEN CAST(substr(VEH_DMAG_SCL_2_ID, 9, 1) AS INTEGER) END AS b
  FROM u
)
SELECT CASE WHEN a IS NULL THEN b WHEN b IS NULL THEN a ELSE greatest(a, b) END AS damage_level,
       CAST(count(*) AS BIGINT) AS units
FROM lv GROUP BY 1
