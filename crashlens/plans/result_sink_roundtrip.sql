-- Analysis 3's rows once per supported format (csv, json, parquet, orc).
WITH p AS (SELECT DISTINCT * FROM crash_persons),
counts AS (
  SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS count
  FROM p WHERE PRSN_GNDR_ID = 'FEMALE' GROUP BY DRVR_LIC_STATE_ID
)
SELECT f.format, counts.DRVR_LIC_STATE_ID, counts.count
FROM (VALUES ('csv'), ('json'), ('parquet'), ('orc')) AS f(format), counts
