-- The five speeding makes joined by ', ', a NULL make skipped.
WITH u AS (SELECT DISTINCT * FROM crash_units),
p AS (SELECT DISTINCT * FROM crash_persons),
c AS (SELECT DISTINCT * FROM crash_charges),
states AS (
  SELECT VEH_LIC_STATE_ID FROM u
  WHERE NOT coalesce(regexp_full_match(trim(VEH_LIC_STATE_ID), '[0-9]+'), false)
  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
),
colours AS (
  SELECT VEH_COLOR_ID FROM u WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
),
counts AS (
  SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS count
  FROM c JOIN p ON c.CRASH_ID = p.CRASH_ID JOIN u ON c.CRASH_ID = u.CRASH_ID
  WHERE contains(c.CHARGE, 'SPEED')
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states WHERE VEH_LIC_STATE_ID IS NOT NULL)
  GROUP BY u.VEH_MAKE_ID
),
top AS (SELECT *, row_number() OVER (ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST) AS pos FROM counts)
SELECT coalesce(string_agg(VEH_MAKE_ID, ', ' ORDER BY pos), '') AS makes FROM top WHERE pos <= 5
