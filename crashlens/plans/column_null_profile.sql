-- Per table and column of the raw tables: rows, NULL rows, 'NA' rows and empty or white-space rows.
SELECT 'crash_units' AS table_name, 'CRASH_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'UNIT_NBR' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE UNIT_NBR IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'UNIT_DESC_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE UNIT_DESC_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE UNIT_DESC_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(UNIT_DESC_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_PARKED_FL' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_PARKED_FL IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_PARKED_FL = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_PARKED_FL, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_HNR_FL' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_HNR_FL IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_HNR_FL = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_HNR_FL, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_LIC_STATE_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_LIC_STATE_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_LIC_STATE_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_LIC_STATE_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VIN' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VIN IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VIN = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VIN, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_MOD_YEAR' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_MOD_YEAR IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_MOD_YEAR = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_MOD_YEAR, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_COLOR_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_COLOR_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_COLOR_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_COLOR_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_MAKE_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_MAKE_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_MAKE_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_MAKE_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_MOD_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_MOD_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_MOD_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_MOD_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_BODY_STYL_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_BODY_STYL_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_BODY_STYL_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_BODY_STYL_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'EMER_RESPNDR_FL' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE EMER_RESPNDR_FL IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE EMER_RESPNDR_FL = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(EMER_RESPNDR_FL, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'OWNR_ZIP' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE OWNR_ZIP IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE OWNR_ZIP = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(OWNR_ZIP, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'FIN_RESP_PROOF_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FIN_RESP_PROOF_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE FIN_RESP_PROOF_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(FIN_RESP_PROOF_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'FIN_RESP_TYPE_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(FIN_RESP_TYPE_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_DMAG_AREA_1_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_DMAG_AREA_1_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_DMAG_AREA_1_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_DMAG_AREA_1_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_DMAG_SCL_1_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_1_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_1_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_DMAG_SCL_1_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'FORCE_DIR_1_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FORCE_DIR_1_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE FORCE_DIR_1_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(FORCE_DIR_1_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_DMAG_AREA_2_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_DMAG_AREA_2_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_DMAG_AREA_2_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_DMAG_AREA_2_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_DMAG_SCL_2_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_2_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_2_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_DMAG_SCL_2_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'FORCE_DIR_2_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FORCE_DIR_2_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE FORCE_DIR_2_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(FORCE_DIR_2_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_INVENTORIED_FL' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_INVENTORIED_FL IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_INVENTORIED_FL = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_INVENTORIED_FL, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_TRANSP_NAME' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_TRANSP_NAME IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_TRANSP_NAME = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_TRANSP_NAME, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_TRANSP_DEST' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_TRANSP_DEST IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_TRANSP_DEST = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_TRANSP_DEST, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'CONTRIB_FACTR_1_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CONTRIB_FACTR_1_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE CONTRIB_FACTR_1_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(CONTRIB_FACTR_1_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'CONTRIB_FACTR_2_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CONTRIB_FACTR_2_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE CONTRIB_FACTR_2_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(CONTRIB_FACTR_2_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'CONTRIB_FACTR_P1_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CONTRIB_FACTR_P1_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE CONTRIB_FACTR_P1_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(CONTRIB_FACTR_P1_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'VEH_TRVL_DIR_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE VEH_TRVL_DIR_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE VEH_TRVL_DIR_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(VEH_TRVL_DIR_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'FIRST_HARM_EVT_INV_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FIRST_HARM_EVT_INV_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE FIRST_HARM_EVT_INV_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(FIRST_HARM_EVT_INV_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'INCAP_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE INCAP_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE INCAP_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(INCAP_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'NONINCAP_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NONINCAP_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE NONINCAP_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(NONINCAP_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'POSS_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE POSS_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE POSS_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(POSS_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'NON_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NON_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE NON_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(NON_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'UNKN_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE UNKN_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE UNKN_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(UNKN_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'TOT_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE TOT_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE TOT_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(TOT_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_units' AS table_name, 'DEATH_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DEATH_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE DEATH_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(DEATH_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_units
UNION ALL
SELECT 'crash_persons' AS table_name, 'CRASH_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'UNIT_NBR' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE UNIT_NBR IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_NBR' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_NBR IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_TYPE_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_TYPE_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_TYPE_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_TYPE_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_OCCPNT_POS_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_OCCPNT_POS_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_OCCPNT_POS_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_OCCPNT_POS_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_INJRY_SEV_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_INJRY_SEV_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_AGE' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_AGE IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_AGE = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_AGE, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_ETHNICITY_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_ETHNICITY_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_ETHNICITY_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_ETHNICITY_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_GNDR_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_GNDR_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_GNDR_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_GNDR_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_EJCT_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_EJCT_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_EJCT_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_EJCT_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_REST_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_REST_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_REST_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_REST_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_AIRBAG_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_AIRBAG_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_AIRBAG_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_AIRBAG_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_HELMET_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_HELMET_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_HELMET_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_HELMET_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_SOL_FL' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_SOL_FL IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_SOL_FL = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_SOL_FL, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_ALC_SPEC_TYPE_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_ALC_SPEC_TYPE_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_ALC_SPEC_TYPE_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_ALC_SPEC_TYPE_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_ALC_RSLT_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_ALC_RSLT_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_ALC_RSLT_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_BAC_TEST_RSLT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_BAC_TEST_RSLT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_BAC_TEST_RSLT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_BAC_TEST_RSLT, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_DRG_SPEC_TYPE_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_DRG_SPEC_TYPE_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_DRG_SPEC_TYPE_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_DRG_SPEC_TYPE_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_DRG_RSLT_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_DRG_RSLT_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_DRG_RSLT_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_DRG_RSLT_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'DRVR_DRG_CAT_1_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DRVR_DRG_CAT_1_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE DRVR_DRG_CAT_1_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(DRVR_DRG_CAT_1_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'PRSN_DEATH_TIME' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_DEATH_TIME IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE PRSN_DEATH_TIME = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(PRSN_DEATH_TIME, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'INCAP_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE INCAP_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE INCAP_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(INCAP_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'NONINCAP_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NONINCAP_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE NONINCAP_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(NONINCAP_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'POSS_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE POSS_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE POSS_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(POSS_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'NON_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NON_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE NON_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(NON_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'UNKN_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE UNKN_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE UNKN_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(UNKN_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'TOT_INJRY_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE TOT_INJRY_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE TOT_INJRY_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(TOT_INJRY_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'DEATH_CNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DEATH_CNT IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE DEATH_CNT = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(DEATH_CNT, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'DRVR_LIC_TYPE_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DRVR_LIC_TYPE_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE DRVR_LIC_TYPE_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(DRVR_LIC_TYPE_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'DRVR_LIC_STATE_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DRVR_LIC_STATE_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE DRVR_LIC_STATE_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(DRVR_LIC_STATE_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'DRVR_LIC_CLS_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DRVR_LIC_CLS_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE DRVR_LIC_CLS_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(DRVR_LIC_CLS_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_persons' AS table_name, 'DRVR_ZIP' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DRVR_ZIP IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE DRVR_ZIP = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(DRVR_ZIP, '\s*')) AS BIGINT) AS blank_rows FROM crash_persons
UNION ALL
SELECT 'crash_charges' AS table_name, 'CRASH_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_charges
UNION ALL
SELECT 'crash_charges' AS table_name, 'UNIT_NBR' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE UNIT_NBR IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_charges
UNION ALL
SELECT 'crash_charges' AS table_name, 'PRSN_NBR' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE PRSN_NBR IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_charges
UNION ALL
SELECT 'crash_charges' AS table_name, 'CHARGE' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CHARGE IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE CHARGE = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(CHARGE, '\s*')) AS BIGINT) AS blank_rows FROM crash_charges
UNION ALL
SELECT 'crash_charges' AS table_name, 'CITATION_NBR' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CITATION_NBR IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE CITATION_NBR = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(CITATION_NBR, '\s*')) AS BIGINT) AS blank_rows FROM crash_charges
UNION ALL
SELECT 'crash_damages' AS table_name, 'CRASH_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_damages
UNION ALL
SELECT 'crash_damages' AS table_name, 'DAMAGED_PROPERTY' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DAMAGED_PROPERTY IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE DAMAGED_PROPERTY = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(DAMAGED_PROPERTY, '\s*')) AS BIGINT) AS blank_rows FROM crash_damages
UNION ALL
SELECT 'crash_endorsements' AS table_name, 'CRASH_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_endorsements
UNION ALL
SELECT 'crash_endorsements' AS table_name, 'UNIT_NBR' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE UNIT_NBR IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_endorsements
UNION ALL
SELECT 'crash_endorsements' AS table_name, 'DRVR_LIC_ENDORS_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DRVR_LIC_ENDORS_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE DRVR_LIC_ENDORS_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(DRVR_LIC_ENDORS_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_endorsements
UNION ALL
SELECT 'crash_restrictions' AS table_name, 'CRASH_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_restrictions
UNION ALL
SELECT 'crash_restrictions' AS table_name, 'UNIT_NBR' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE UNIT_NBR IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS na_rows, CAST(0 AS BIGINT) AS blank_rows FROM crash_restrictions
UNION ALL
SELECT 'crash_restrictions' AS table_name, 'DRVR_LIC_RESTRIC_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DRVR_LIC_RESTRIC_ID IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE DRVR_LIC_RESTRIC_ID = 'NA') AS BIGINT) AS na_rows, CAST(count(*) FILTER (WHERE regexp_full_match(DRVR_LIC_RESTRIC_ID, '\s*')) AS BIGINT) AS blank_rows FROM crash_restrictions
