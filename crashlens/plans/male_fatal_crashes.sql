-- Crashes with at least one male person whose death counter reads 1.
SELECT CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes FROM crash_persons
WHERE PRSN_GNDR_ID = 'MALE' AND regexp_full_match(trim(DEATH_CNT), '[0-9]+')
  AND TRY_CAST(trim(DEATH_CNT) AS BIGINT) = 1
