-- Number of clean person rows of males killed.
WITH p AS (SELECT DISTINCT * FROM crash_persons)
SELECT CAST(count(*) AS BIGINT) AS persons FROM p
WHERE PRSN_GNDR_ID = 'MALE'
  AND regexp_full_match(trim(DEATH_CNT), '[0-9]+')
  AND TRY_CAST(trim(DEATH_CNT) AS BIGINT) = 1
