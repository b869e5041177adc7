-- Clean charges of fatal crashes (a unit death counter of 1 or more, or a person killed) per normal charge text.
WITH c AS (SELECT DISTINCT * FROM crash_charges),
fatal AS (
  SELECT CRASH_ID FROM crash_units
  WHERE regexp_full_match(trim(DEATH_CNT), '[0-9]+') AND TRY_CAST(trim(DEATH_CNT) AS BIGINT) >= 1
  UNION
  SELECT CRASH_ID FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED'
)
SELECT upper(regexp_replace(regexp_replace(CHARGE, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS charge,
       CAST(count(*) AS BIGINT) AS charges
FROM c WHERE CRASH_ID IN (SELECT CRASH_ID FROM fatal) GROUP BY 1
