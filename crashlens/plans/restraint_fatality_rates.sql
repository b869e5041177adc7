-- Clean persons, persons killed and the killed share per restraint use.
WITH p AS (SELECT DISTINCT * FROM crash_persons)
SELECT PRSN_REST_ID, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS DOUBLE) / count(*) AS killed_share
FROM p GROUP BY 1
