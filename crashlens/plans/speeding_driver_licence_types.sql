-- Distinct persons per licence type with a charge whose normal text contains 'SPEED'.
WITH charged AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM crash_charges
  WHERE contains(upper(regexp_replace(regexp_replace(CHARGE, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), 'SPEED')
),
kept AS (
  SELECT DISTINCT p.DRVR_LIC_TYPE_ID, p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR FROM crash_persons p
  JOIN charged k ON p.CRASH_ID = k.CRASH_ID AND p.UNIT_NBR = k.UNIT_NBR AND p.PRSN_NBR = k.PRSN_NBR
)
SELECT DRVR_LIC_TYPE_ID, CAST(count(*) AS BIGINT) AS persons FROM kept GROUP BY 1
