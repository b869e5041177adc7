-- One headline per analysis of the crash report, as text.
WITH u AS (SELECT DISTINCT * FROM crash_units),
p AS (SELECT DISTINCT * FROM crash_persons),
c AS (SELECT DISTINCT * FROM crash_charges),
d AS (SELECT DISTINCT * FROM crash_damages),
a1 AS (
  SELECT CAST(count(*) AS VARCHAR) AS answer FROM p
  WHERE PRSN_GNDR_ID = 'MALE' AND regexp_full_match(trim(DEATH_CNT), '[0-9]+') AND TRY_CAST(trim(DEATH_CNT) AS BIGINT) = 1
),
a2 AS (SELECT CAST(count(*) AS VARCHAR) AS answer FROM u WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')),
a3_rank AS (
  SELECT DRVR_LIC_STATE_ID FROM p WHERE PRSN_GNDR_ID = 'FEMALE'
  GROUP BY DRVR_LIC_STATE_ID ORDER BY count(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
),
a3 AS (SELECT (SELECT DRVR_LIC_STATE_ID FROM a3_rank) AS answer),
a4_tot AS (
  SELECT VEH_MAKE_ID,
         sum(CASE WHEN regexp_full_match(trim(TOT_INJRY_CNT), '[0-9]+') THEN TRY_CAST(trim(TOT_INJRY_CNT) AS BIGINT) END
           + CASE WHEN regexp_full_match(trim(DEATH_CNT), '[0-9]+') THEN TRY_CAST(trim(DEATH_CNT) AS BIGINT) END) AS t
  FROM u WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID
),
a4_rank AS (SELECT VEH_MAKE_ID, row_number() OVER (ORDER BY t DESC NULLS LAST, VEH_MAKE_ID) AS pos FROM a4_tot),
a4 AS (SELECT coalesce(string_agg(VEH_MAKE_ID, ', ' ORDER BY pos), '') AS answer FROM a4_rank WHERE pos BETWEEN 5 AND 14),
a6_cnt AS (
  SELECT p.DRVR_ZIP, count(*) AS n FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID
  WHERE p.DRVR_ZIP IS NOT NULL AND (coalesce(contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL'), false)
                                   OR coalesce(contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'), false))
  GROUP BY p.DRVR_ZIP
),
a6_rank AS (SELECT DRVR_ZIP, row_number() OVER (ORDER BY n DESC, DRVR_ZIP) AS pos FROM a6_cnt),
a6 AS (SELECT coalesce(string_agg(DRVR_ZIP, ',' ORDER BY pos), '') AS answer FROM a6_rank WHERE pos <= 5),
a7 AS (
  SELECT CAST(count(DISTINCT u.CRASH_ID) AS VARCHAR) AS answer FROM u JOIN d ON u.CRASH_ID = d.CRASH_ID
  WHERE (coalesce(contains(d.DAMAGED_PROPERTY, 'NO DAMAGE'), false) OR coalesce(contains(d.DAMAGED_PROPERTY, 'NONE'), false))
    AND (coalesce(regexp_matches(u.VEH_DMAG_SCL_1_ID, '[5-9]'), false) OR coalesce(regexp_matches(u.VEH_DMAG_SCL_2_ID, '[5-9]'), false))
    AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
),
states AS (
  SELECT VEH_LIC_STATE_ID FROM u WHERE NOT coalesce(regexp_full_match(trim(VEH_LIC_STATE_ID), '[0-9]+'), false)
  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
),
colours AS (
  SELECT VEH_COLOR_ID FROM u WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
),
a8_cnt AS (
  SELECT u.VEH_MAKE_ID, count(*) AS n
  FROM c JOIN p ON c.CRASH_ID = p.CRASH_ID JOIN u ON c.CRASH_ID = u.CRASH_ID
  WHERE contains(c.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states WHERE VEH_LIC_STATE_ID IS NOT NULL)
  GROUP BY u.VEH_MAKE_ID
),
a8_rank AS (SELECT VEH_MAKE_ID, row_number() OVER (ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST) AS pos FROM a8_cnt),
a8 AS (SELECT coalesce(string_agg(VEH_MAKE_ID, ', ' ORDER BY pos), '') AS answer FROM a8_rank WHERE pos <= 5)
SELECT 'A1' AS analysis, answer FROM a1
UNION ALL SELECT 'A2', answer FROM a2
UNION ALL SELECT 'A3', answer FROM a3
UNION ALL SELECT 'A4', answer FROM a4
UNION ALL SELECT 'A5', CAST(NULL AS VARCHAR)
UNION ALL SELECT 'A6', answer FROM a6
UNION ALL SELECT 'A7', answer FROM a7
UNION ALL SELECT 'A8', answer FROM a8
