-- Makes ranked 5th to 15th by injuries plus deaths, a NULL or unreadable counter counting 0.
WITH u AS (SELECT DISTINCT * FROM crash_units),
c AS (
  SELECT VEH_MAKE_ID,
         coalesce(CASE WHEN regexp_full_match(trim(TOT_INJRY_CNT), '[0-9]+') THEN TRY_CAST(trim(TOT_INJRY_CNT) AS BIGINT) END, 0)
       + coalesce(CASE WHEN regexp_full_match(trim(DEATH_CNT), '[0-9]+') THEN TRY_CAST(trim(DEATH_CNT) AS BIGINT) END, 0) AS cas
  FROM u WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
),
totals AS (SELECT VEH_MAKE_ID, CAST(sum(cas) AS BIGINT) AS TOT_CASUALTIES FROM c GROUP BY VEH_MAKE_ID),
ranked AS (SELECT *, row_number() OVER (ORDER BY TOT_CASUALTIES DESC, VEH_MAKE_ID ASC) AS pos FROM totals)
SELECT VEH_MAKE_ID, TOT_CASUALTIES FROM ranked WHERE pos BETWEEN 5 AND 15 ORDER BY pos
