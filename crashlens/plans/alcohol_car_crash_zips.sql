-- Five driver ZIPs with most distinct crashes of a passenger car with an alcohol factor, own unit only.
WITH p AS (SELECT DISTINCT * FROM crash_persons),
u AS (SELECT DISTINCT * FROM crash_units),
counts AS (
  SELECT p.DRVR_ZIP, CAST(count(DISTINCT p.CRASH_ID) AS BIGINT) AS crashes
  FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE starts_with(u.VEH_BODY_STYL_ID, 'PASSENGER CAR') AND p.DRVR_ZIP IS NOT NULL
    AND (coalesce(contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL'), false)
      OR coalesce(contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'), false)
      OR coalesce(contains(u.CONTRIB_FACTR_P1_ID, 'ALCOHOL'), false))
  GROUP BY p.DRVR_ZIP
)
SELECT DRVR_ZIP, crashes FROM counts ORDER BY crashes DESC, DRVR_ZIP ASC LIMIT 5
