-- Distinct crashes among the severe no-damage pairs, accepting three insurance types.
WITH u AS (SELECT DISTINCT * FROM crash_units),
d AS (SELECT DISTINCT * FROM crash_damages),
pairs AS (
  SELECT u.*, d.DAMAGED_PROPERTY
  FROM u JOIN d ON u.CRASH_ID = d.CRASH_ID
  WHERE (coalesce(contains(d.DAMAGED_PROPERTY, 'NO DAMAGE'), false) OR coalesce(contains(d.DAMAGED_PROPERTY, 'NONE'), false))
    AND (coalesce(regexp_matches(u.VEH_DMAG_SCL_1_ID, '[5-9]'), false) OR coalesce(regexp_matches(u.VEH_DMAG_SCL_2_ID, '[5-9]'), false))
    AND u.FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY', 'INSURANCE BINDER'))
SELECT CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes FROM pairs
