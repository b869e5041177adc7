-- Crashes with a unit damaged above level 4 under one of three insurance types and no real property damage.
WITH q AS (
  SELECT DISTINCT CRASH_ID FROM crash_units
  WHERE FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY', 'INSURANCE BINDER')
    AND (coalesce(TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_1_ID, 'DAMAGED ([0-9]+)', 1), '') AS BIGINT) > 4, false)
      OR coalesce(TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_2_ID, 'DAMAGED ([0-9]+)', 1), '') AS BIGINT) > 4, false))
),
real_damage AS (
  SELECT DISTINCT CRASH_ID FROM crash_damages
  WHERE DAMAGED_PROPERTY IS NOT NULL AND DAMAGED_PROPERTY <> 'NONE' AND NOT contains(DAMAGED_PROPERTY, 'NO DAMAGE')
)
SELECT CAST(count(*) AS BIGINT) AS crashes FROM q WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM real_damage)
