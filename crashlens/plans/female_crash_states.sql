-- Distinct crashes with a female person per real licence state.
SELECT DRVR_LIC_STATE_ID, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes FROM crash_persons
WHERE PRSN_GNDR_ID = 'FEMALE' AND DRVR_LIC_STATE_ID IS NOT NULL
  AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')
GROUP BY DRVR_LIC_STATE_ID
