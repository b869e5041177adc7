-- Every value of every text column of clean units, with its row count.
WITH u AS (SELECT DISTINCT * FROM crash_units)
SELECT 'UNIT_DESC_ID' AS column_name, UNIT_DESC_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY UNIT_DESC_ID
UNION ALL
SELECT 'VEH_PARKED_FL' AS column_name, VEH_PARKED_FL AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_PARKED_FL
UNION ALL
SELECT 'VEH_HNR_FL' AS column_name, VEH_HNR_FL AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_HNR_FL
UNION ALL
SELECT 'VEH_LIC_STATE_ID' AS column_name, VEH_LIC_STATE_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_LIC_STATE_ID
UNION ALL
SELECT 'VIN' AS column_name, VIN AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VIN
UNION ALL
SELECT 'VEH_MOD_YEAR' AS column_name, VEH_MOD_YEAR AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_MOD_YEAR
UNION ALL
SELECT 'VEH_COLOR_ID' AS column_name, VEH_COLOR_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_COLOR_ID
UNION ALL
SELECT 'VEH_MAKE_ID' AS column_name, VEH_MAKE_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_MAKE_ID
UNION ALL
SELECT 'VEH_MOD_ID' AS column_name, VEH_MOD_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_MOD_ID
UNION ALL
SELECT 'VEH_BODY_STYL_ID' AS column_name, VEH_BODY_STYL_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_BODY_STYL_ID
UNION ALL
SELECT 'EMER_RESPNDR_FL' AS column_name, EMER_RESPNDR_FL AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY EMER_RESPNDR_FL
UNION ALL
SELECT 'OWNR_ZIP' AS column_name, OWNR_ZIP AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY OWNR_ZIP
UNION ALL
SELECT 'FIN_RESP_PROOF_ID' AS column_name, FIN_RESP_PROOF_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY FIN_RESP_PROOF_ID
UNION ALL
SELECT 'FIN_RESP_TYPE_ID' AS column_name, FIN_RESP_TYPE_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY FIN_RESP_TYPE_ID
UNION ALL
SELECT 'VEH_DMAG_AREA_1_ID' AS column_name, VEH_DMAG_AREA_1_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_DMAG_AREA_1_ID
UNION ALL
SELECT 'VEH_DMAG_SCL_1_ID' AS column_name, VEH_DMAG_SCL_1_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_DMAG_SCL_1_ID
UNION ALL
SELECT 'FORCE_DIR_1_ID' AS column_name, FORCE_DIR_1_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY FORCE_DIR_1_ID
UNION ALL
SELECT 'VEH_DMAG_AREA_2_ID' AS column_name, VEH_DMAG_AREA_2_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_DMAG_AREA_2_ID
UNION ALL
SELECT 'VEH_DMAG_SCL_2_ID' AS column_name, VEH_DMAG_SCL_2_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_DMAG_SCL_2_ID
UNION ALL
SELECT 'FORCE_DIR_2_ID' AS column_name, FORCE_DIR_2_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY FORCE_DIR_2_ID
UNION ALL
SELECT 'VEH_INVENTORIED_FL' AS column_name, VEH_INVENTORIED_FL AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_INVENTORIED_FL
UNION ALL
SELECT 'VEH_TRANSP_NAME' AS column_name, VEH_TRANSP_NAME AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_TRANSP_NAME
UNION ALL
SELECT 'VEH_TRANSP_DEST' AS column_name, VEH_TRANSP_DEST AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_TRANSP_DEST
UNION ALL
SELECT 'CONTRIB_FACTR_1_ID' AS column_name, CONTRIB_FACTR_1_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY CONTRIB_FACTR_1_ID
UNION ALL
SELECT 'CONTRIB_FACTR_2_ID' AS column_name, CONTRIB_FACTR_2_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY CONTRIB_FACTR_2_ID
UNION ALL
SELECT 'CONTRIB_FACTR_P1_ID' AS column_name, CONTRIB_FACTR_P1_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY CONTRIB_FACTR_P1_ID
UNION ALL
SELECT 'VEH_TRVL_DIR_ID' AS column_name, VEH_TRVL_DIR_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY VEH_TRVL_DIR_ID
UNION ALL
SELECT 'FIRST_HARM_EVT_INV_ID' AS column_name, FIRST_HARM_EVT_INV_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY FIRST_HARM_EVT_INV_ID
UNION ALL
SELECT 'INCAP_INJRY_CNT' AS column_name, INCAP_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY INCAP_INJRY_CNT
UNION ALL
SELECT 'NONINCAP_INJRY_CNT' AS column_name, NONINCAP_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY NONINCAP_INJRY_CNT
UNION ALL
SELECT 'POSS_INJRY_CNT' AS column_name, POSS_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY POSS_INJRY_CNT
UNION ALL
SELECT 'NON_INJRY_CNT' AS column_name, NON_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY NON_INJRY_CNT
UNION ALL
SELECT 'UNKN_INJRY_CNT' AS column_name, UNKN_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY UNKN_INJRY_CNT
UNION ALL
SELECT 'TOT_INJRY_CNT' AS column_name, TOT_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY TOT_INJRY_CNT
UNION ALL
SELECT 'DEATH_CNT' AS column_name, DEATH_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM u GROUP BY DEATH_CNT
