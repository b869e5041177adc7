-- Top five makes over speeding charges joined to their own person and unit, states ranked by charges.
WITH u AS (SELECT DISTINCT * FROM crash_units),
p AS (SELECT DISTINCT * FROM crash_persons),
c AS (SELECT DISTINCT * FROM crash_charges),
states AS (
  SELECT u.VEH_LIC_STATE_ID FROM c JOIN u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_LIC_STATE_ID IS NOT NULL AND u.VEH_LIC_STATE_ID <> 'NA'
    AND NOT regexp_full_match(trim(u.VEH_LIC_STATE_ID), '[0-9]+')
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 25
),
colours AS (
  SELECT VEH_COLOR_ID FROM u WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 10
),
counts AS (
  SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS count
  FROM c JOIN p ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
         JOIN u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE contains(c.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
    AND u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID <> 'NA'
  GROUP BY 1
)
SELECT VEH_MAKE_ID, count FROM counts ORDER BY count DESC, VEH_MAKE_ID ASC LIMIT 5
