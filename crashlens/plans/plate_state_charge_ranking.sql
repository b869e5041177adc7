-- Plate states ranked by clean charges joined to their own clean unit.
WITH u AS (SELECT DISTINCT * FROM crash_units),
c AS (SELECT DISTINCT * FROM crash_charges),
counts AS (
  SELECT u.VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS charges
  FROM c JOIN u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR GROUP BY 1
)
SELECT VEH_LIC_STATE_ID, charges,
       CAST(row_number() OVER (ORDER BY charges DESC, VEH_LIC_STATE_ID ASC NULLS LAST) AS INTEGER) AS rank
FROM counts
