-- Person rows of males killed: clean persons, gender exactly 'MALE', death counter reading 1.
WITH p AS (SELECT DISTINCT * FROM crash_persons)
SELECT * FROM p
WHERE PRSN_GNDR_ID = 'MALE'
  AND regexp_full_match(trim(DEATH_CNT), '[0-9]+')
  AND TRY_CAST(trim(DEATH_CNT) AS BIGINT) = 1
