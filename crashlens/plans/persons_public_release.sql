WITH person AS (
  SELECT min(PRSN_AGE) AS age, min(PRSN_GNDR_ID) AS PRSN_GNDR_ID, min(PRSN_ETHNICITY_ID) AS PRSN_ETHNICITY_ID,
         min(DRVR_ZIP) AS zip, min(PRSN_INJRY_SEV_ID) AS PRSN_INJRY_SEV_ID, min(PRSN_REST_ID) AS PRSN_REST_ID
  FROM crash_persons GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
), coarse AS (
  SELECT CASE WHEN regexp_full_match(trim(age), '[0-9]+') AND TRY_CAST(trim(age) AS INT) <= 120
              THEN CAST(trim(age) AS INT) // 10 * 10 END AS age_from, PRSN_GNDR_ID, PRSN_ETHNICITY_ID,
         CASE WHEN regexp_full_match(zip, '[0-9]{5}|[0-9]{9}') THEN left(zip, 3) END AS zip3, PRSN_INJRY_SEV_ID, PRSN_REST_ID
  FROM person
), first_round AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY age_from, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 5 THEN zip3 END AS zip3)
  FROM coarse
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY age_from, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 5 AS many FROM first_round
), second_round AS (
  SELECT age_from, PRSN_GNDR_ID, CASE WHEN many THEN PRSN_ETHNICITY_ID END AS PRSN_ETHNICITY_ID,
         CASE WHEN many THEN zip3 END AS zip3, PRSN_INJRY_SEV_ID, PRSN_REST_ID
  FROM counted
), counted_again AS (
  SELECT *, count(*) OVER (PARTITION BY age_from, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 5 AS many FROM second_round
)
SELECT CASE WHEN many THEN age_from END AS age_from, CASE WHEN many THEN PRSN_GNDR_ID END AS PRSN_GNDR_ID,
       CASE WHEN many THEN PRSN_ETHNICITY_ID END AS PRSN_ETHNICITY_ID, CASE WHEN many THEN zip3 END AS zip3,
       PRSN_INJRY_SEV_ID, PRSN_REST_ID
FROM counted_again
