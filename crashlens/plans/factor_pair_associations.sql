WITH listed AS (
  SELECT CRASH_ID, unnest([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID]) AS factor FROM crash_units),
f AS (SELECT DISTINCT * FROM listed WHERE factor NOT IN ('NA', 'NONE')),
n AS (SELECT factor, count(*) AS n FROM f GROUP BY factor),
pairs AS (
  SELECT a.factor AS factor_a, b.factor AS factor_b, count(*) AS crashes
  FROM f a JOIN f b ON a.CRASH_ID = b.CRASH_ID AND a.factor < b.factor GROUP BY ALL)
SELECT factor_a, factor_b, crashes,
  crashes * (SELECT count(DISTINCT CRASH_ID) FROM crash_units)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN n x ON x.factor = factor_a JOIN n y ON y.factor = factor_b
