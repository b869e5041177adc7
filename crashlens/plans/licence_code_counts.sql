-- Distinct units per licence endorsement and restriction code (NULL a code).
SELECT 'endorsement' AS kind, DRVR_LIC_ENDORS_ID AS code, CAST(count(DISTINCT (CRASH_ID, UNIT_NBR)) AS BIGINT) AS units
FROM crash_endorsements GROUP BY 2
UNION ALL
SELECT 'restriction', DRVR_LIC_RESTRIC_ID, CAST(count(DISTINCT (CRASH_ID, UNIT_NBR)) AS BIGINT)
FROM crash_restrictions GROUP BY 2
