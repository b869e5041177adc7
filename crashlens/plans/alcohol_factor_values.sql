-- Distinct contributing-factor texts containing 'ALCOHOL', per factor column.
SELECT DISTINCT 'CONTRIB_FACTR_1_ID' AS column_name, CONTRIB_FACTR_1_ID AS value FROM crash_units WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL')
UNION
SELECT DISTINCT 'CONTRIB_FACTR_2_ID', CONTRIB_FACTR_2_ID FROM crash_units WHERE contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
UNION
SELECT DISTINCT 'CONTRIB_FACTR_P1_ID', CONTRIB_FACTR_P1_ID FROM crash_units WHERE contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL')
