-- Clean units listing each contributing factor in any of the three factor columns, once per unit.
WITH u AS (SELECT DISTINCT * FROM crash_units),
numbered AS (SELECT row_number() OVER () AS rid, * FROM u),
listed AS (
  SELECT rid, CONTRIB_FACTR_1_ID AS factor FROM numbered
  UNION SELECT rid, CONTRIB_FACTR_2_ID FROM numbered
  UNION SELECT rid, CONTRIB_FACTR_P1_ID FROM numbered
)
SELECT factor, CAST(count(*) AS BIGINT) AS units FROM listed
WHERE factor IS NOT NULL AND factor NOT IN ('NA', 'NONE') GROUP BY 1
