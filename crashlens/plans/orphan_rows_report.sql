-- Per dependent table: clean rows and distinct crashes whose crash has no unit rows.
SELECT 'crash_persons' AS table_name, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS orphan_crashes
FROM (SELECT DISTINCT * FROM crash_persons) WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_units)
UNION ALL
SELECT 'crash_charges' AS table_name, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS orphan_crashes
FROM (SELECT DISTINCT * FROM crash_charges) WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_units)
UNION ALL
SELECT 'crash_damages' AS table_name, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS orphan_crashes
FROM (SELECT DISTINCT * FROM crash_damages) WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_units)
UNION ALL
SELECT 'crash_endorsements' AS table_name, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS orphan_crashes
FROM (SELECT DISTINCT * FROM crash_endorsements) WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_units)
UNION ALL
SELECT 'crash_restrictions' AS table_name, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS orphan_crashes
FROM (SELECT DISTINCT * FROM crash_restrictions) WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_units)
