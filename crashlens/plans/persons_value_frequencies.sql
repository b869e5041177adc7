-- Every value of every text column of clean persons, with its row count.
WITH p AS (SELECT DISTINCT * FROM crash_persons)
SELECT 'PRSN_TYPE_ID' AS column_name, PRSN_TYPE_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_TYPE_ID
UNION ALL
SELECT 'PRSN_OCCPNT_POS_ID' AS column_name, PRSN_OCCPNT_POS_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_OCCPNT_POS_ID
UNION ALL
SELECT 'PRSN_INJRY_SEV_ID' AS column_name, PRSN_INJRY_SEV_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_INJRY_SEV_ID
UNION ALL
SELECT 'PRSN_AGE' AS column_name, PRSN_AGE AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_AGE
UNION ALL
SELECT 'PRSN_ETHNICITY_ID' AS column_name, PRSN_ETHNICITY_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_ETHNICITY_ID
UNION ALL
SELECT 'PRSN_GNDR_ID' AS column_name, PRSN_GNDR_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_GNDR_ID
UNION ALL
SELECT 'PRSN_EJCT_ID' AS column_name, PRSN_EJCT_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_EJCT_ID
UNION ALL
SELECT 'PRSN_REST_ID' AS column_name, PRSN_REST_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_REST_ID
UNION ALL
SELECT 'PRSN_AIRBAG_ID' AS column_name, PRSN_AIRBAG_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_AIRBAG_ID
UNION ALL
SELECT 'PRSN_HELMET_ID' AS column_name, PRSN_HELMET_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_HELMET_ID
UNION ALL
SELECT 'PRSN_SOL_FL' AS column_name, PRSN_SOL_FL AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_SOL_FL
UNION ALL
SELECT 'PRSN_ALC_SPEC_TYPE_ID' AS column_name, PRSN_ALC_SPEC_TYPE_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_ALC_SPEC_TYPE_ID
UNION ALL
SELECT 'PRSN_ALC_RSLT_ID' AS column_name, PRSN_ALC_RSLT_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_ALC_RSLT_ID
UNION ALL
SELECT 'PRSN_BAC_TEST_RSLT' AS column_name, PRSN_BAC_TEST_RSLT AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_BAC_TEST_RSLT
UNION ALL
SELECT 'PRSN_DRG_SPEC_TYPE_ID' AS column_name, PRSN_DRG_SPEC_TYPE_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_DRG_SPEC_TYPE_ID
UNION ALL
SELECT 'PRSN_DRG_RSLT_ID' AS column_name, PRSN_DRG_RSLT_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_DRG_RSLT_ID
UNION ALL
SELECT 'DRVR_DRG_CAT_1_ID' AS column_name, DRVR_DRG_CAT_1_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY DRVR_DRG_CAT_1_ID
UNION ALL
SELECT 'PRSN_DEATH_TIME' AS column_name, PRSN_DEATH_TIME AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY PRSN_DEATH_TIME
UNION ALL
SELECT 'INCAP_INJRY_CNT' AS column_name, INCAP_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY INCAP_INJRY_CNT
UNION ALL
SELECT 'NONINCAP_INJRY_CNT' AS column_name, NONINCAP_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY NONINCAP_INJRY_CNT
UNION ALL
SELECT 'POSS_INJRY_CNT' AS column_name, POSS_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY POSS_INJRY_CNT
UNION ALL
SELECT 'NON_INJRY_CNT' AS column_name, NON_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY NON_INJRY_CNT
UNION ALL
SELECT 'UNKN_INJRY_CNT' AS column_name, UNKN_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY UNKN_INJRY_CNT
UNION ALL
SELECT 'TOT_INJRY_CNT' AS column_name, TOT_INJRY_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY TOT_INJRY_CNT
UNION ALL
SELECT 'DEATH_CNT' AS column_name, DEATH_CNT AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY DEATH_CNT
UNION ALL
SELECT 'DRVR_LIC_TYPE_ID' AS column_name, DRVR_LIC_TYPE_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY DRVR_LIC_TYPE_ID
UNION ALL
SELECT 'DRVR_LIC_STATE_ID' AS column_name, DRVR_LIC_STATE_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY DRVR_LIC_STATE_ID
UNION ALL
SELECT 'DRVR_LIC_CLS_ID' AS column_name, DRVR_LIC_CLS_ID AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY DRVR_LIC_CLS_ID
UNION ALL
SELECT 'DRVR_ZIP' AS column_name, DRVR_ZIP AS value, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY DRVR_ZIP
