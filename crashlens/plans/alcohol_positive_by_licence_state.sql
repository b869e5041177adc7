-- Per licence state with a tested clean person: tested, positive and the positive share.
WITH p AS (SELECT DISTINCT * FROM crash_persons)
SELECT DRVR_LIC_STATE_ID,
       CAST(count(*) FILTER (WHERE PRSN_ALC_RSLT_ID IN ('Positive', 'Negative')) AS BIGINT) AS tested,
       CAST(count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'Positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'Positive') AS DOUBLE)
         / count(*) FILTER (WHERE PRSN_ALC_RSLT_ID IN ('Positive', 'Negative')) AS positive_share
FROM p GROUP BY 1
HAVING count(*) FILTER (WHERE PRSN_ALC_RSLT_ID IN ('Positive', 'Negative')) > 0
