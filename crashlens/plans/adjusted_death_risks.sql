WITH person AS (
  SELECT CRASH_ID, UNIT_NBR, bool_or(PRSN_INJRY_SEV_ID = 'KILLED') AS dead, min(PRSN_REST_ID) AS PRSN_REST_ID,
         min(PRSN_EJCT_ID) AS PRSN_EJCT_ID, min(PRSN_AIRBAG_ID) AS PRSN_AIRBAG_ID, min(PRSN_HELMET_ID) AS PRSN_HELMET_ID,
         min(PRSN_ALC_RSLT_ID) AS PRSN_ALC_RSLT_ID
  FROM study_persons GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
  HAVING bool_or(PRSN_INJRY_SEV_ID IN ('NOT INJURED', 'POSSIBLE INJURY', 'NON-INCAPACITATING INJURY', 'INCAPACITATING INJURY', 'KILLED'))
), unit AS (
  SELECT CRASH_ID, UNIT_NBR, min(VEH_DMAG_SCL_1_ID) AS damage, min(VEH_BODY_STYL_ID) AS body FROM study_units GROUP BY ALL
), long AS (
  UNPIVOT (SELECT person.* EXCLUDE (CRASH_ID, UNIT_NBR), damage, body FROM person JOIN unit USING (CRASH_ID, UNIT_NBR))
  ON PRSN_REST_ID, PRSN_EJCT_ID, PRSN_AIRBAG_ID, PRSN_HELMET_ID, PRSN_ALC_RSLT_ID INTO NAME attribute VALUE value
), baseline(attribute, base) AS (
  VALUES ('PRSN_REST_ID', 'SHOULDER & LAP BELT'), ('PRSN_EJCT_ID', 'NO'), ('PRSN_AIRBAG_ID', 'NOT DEPLOYED'),
         ('PRSN_HELMET_ID', 'NOT WORN'), ('PRSN_ALC_RSLT_ID', 'Negative')
), counted AS (
  SELECT attribute, value, base, damage, body, count(*) FILTER (dead) AS killed, count(*) FILTER (NOT dead) AS alive
  FROM long JOIN baseline USING (attribute) GROUP BY ALL
), compared AS (
  SELECT x.attribute, x.value, x.killed, x.alive, y.killed AS c, y.alive AS d, x.killed + x.alive + y.killed + y.alive AS n
  FROM counted x LEFT JOIN counted y
    ON x.attribute = y.attribute AND y.value = y.base AND x.damage IS NOT DISTINCT FROM y.damage AND x.body IS NOT DISTINCT FROM y.body
  WHERE x.value <> x.base
)
SELECT attribute, value, CAST(sum(killed + alive) AS BIGINT) AS persons, CAST(sum(killed) AS BIGINT) AS killed,
       sum(killed * d / n) / nullif(sum(alive * c / n), 0) AS odds_ratio
FROM compared GROUP BY attribute, value
