-- Clean persons with the seven counters read as whole numbers (unreadable as NULL).
SELECT CRASH_ID,
       UNIT_NBR,
       PRSN_NBR,
       PRSN_TYPE_ID,
       PRSN_OCCPNT_POS_ID,
       PRSN_INJRY_SEV_ID,
       PRSN_AGE,
       PRSN_ETHNICITY_ID,
       PRSN_GNDR_ID,
       PRSN_EJCT_ID,
       PRSN_REST_ID,
       PRSN_AIRBAG_ID,
       PRSN_HELMET_ID,
       PRSN_SOL_FL,
       PRSN_ALC_SPEC_TYPE_ID,
       PRSN_ALC_RSLT_ID,
       PRSN_BAC_TEST_RSLT,
       PRSN_DRG_SPEC_TYPE_ID,
       PRSN_DRG_RSLT_ID,
       DRVR_DRG_CAT_1_ID,
       PRSN_DEATH_TIME,
       CASE WHEN regexp_full_match(trim(INCAP_INJRY_CNT), '[0-9]+') THEN TRY_CAST(trim(INCAP_INJRY_CNT) AS BIGINT) END AS INCAP_INJRY_CNT,
       CASE WHEN regexp_full_match(trim(NONINCAP_INJRY_CNT), '[0-9]+') THEN TRY_CAST(trim(NONINCAP_INJRY_CNT) AS BIGINT) END AS NONINCAP_INJRY_CNT,
       CASE WHEN regexp_full_match(trim(POSS_INJRY_CNT), '[0-9]+') THEN TRY_CAST(trim(POSS_INJRY_CNT) AS BIGINT) END AS POSS_INJRY_CNT,
       CASE WHEN regexp_full_match(trim(NON_INJRY_CNT), '[0-9]+') THEN TRY_CAST(trim(NON_INJRY_CNT) AS BIGINT) END AS NON_INJRY_CNT,
       CASE WHEN regexp_full_match(trim(UNKN_INJRY_CNT), '[0-9]+') THEN TRY_CAST(trim(UNKN_INJRY_CNT) AS BIGINT) END AS UNKN_INJRY_CNT,
       CASE WHEN regexp_full_match(trim(TOT_INJRY_CNT), '[0-9]+') THEN TRY_CAST(trim(TOT_INJRY_CNT) AS BIGINT) END AS TOT_INJRY_CNT,
       CASE WHEN regexp_full_match(trim(DEATH_CNT), '[0-9]+') THEN TRY_CAST(trim(DEATH_CNT) AS BIGINT) END AS DEATH_CNT,
       DRVR_LIC_TYPE_ID,
       DRVR_LIC_STATE_ID,
       DRVR_LIC_CLS_ID,
       DRVR_ZIP
FROM (SELECT DISTINCT * FROM crash_persons)
