-- Clean female person rows per licence state; NULL and sentinels are groups.
WITH p AS (SELECT DISTINCT * FROM crash_persons)
SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS count
FROM p WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
