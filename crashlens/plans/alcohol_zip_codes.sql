-- Five driver ZIPs with most pairs of an alcohol-factor unit and a person of the same crash.
WITH p AS (SELECT DISTINCT * FROM crash_persons),
u AS (SELECT DISTINCT * FROM crash_units),
counts AS (
  SELECT p.DRVR_ZIP, CAST(count(*) AS BIGINT) AS count
  FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID
  WHERE p.DRVR_ZIP IS NOT NULL
    AND (coalesce(contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL'), false)
         OR coalesce(contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'), false))
  GROUP BY p.DRVR_ZIP
),
top AS (SELECT *, row_number() OVER (ORDER BY count DESC, DRVR_ZIP ASC) AS pos FROM counts)
SELECT DRVR_ZIP, count FROM top WHERE pos <= 5 ORDER BY pos
