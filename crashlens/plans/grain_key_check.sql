-- Per table: clean rows, key values held by several clean rows, and whether the grain is a key.
SELECT 'crash_units' AS table_name, 'CRASH_ID,UNIT_NBR' AS key_columns,
       CAST(sum(n) AS BIGINT) AS clean_rows, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       count(*) FILTER (WHERE n > 1) = 0 AS is_key
FROM (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM crash_units) GROUP BY CRASH_ID, UNIT_NBR)
UNION ALL
SELECT 'crash_persons' AS table_name, 'CRASH_ID,UNIT_NBR,PRSN_NBR' AS key_columns,
       CAST(sum(n) AS BIGINT) AS clean_rows, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       count(*) FILTER (WHERE n > 1) = 0 AS is_key
FROM (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM crash_persons) GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR)
UNION ALL
SELECT 'crash_charges' AS table_name, 'CRASH_ID,UNIT_NBR,PRSN_NBR' AS key_columns,
       CAST(sum(n) AS BIGINT) AS clean_rows, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       count(*) FILTER (WHERE n > 1) = 0 AS is_key
FROM (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM crash_charges) GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR)
UNION ALL
SELECT 'crash_endorsements' AS table_name, 'CRASH_ID,UNIT_NBR' AS key_columns,
       CAST(sum(n) AS BIGINT) AS clean_rows, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       count(*) FILTER (WHERE n > 1) = 0 AS is_key
FROM (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM crash_endorsements) GROUP BY CRASH_ID, UNIT_NBR)
UNION ALL
SELECT 'crash_restrictions' AS table_name, 'CRASH_ID,UNIT_NBR' AS key_columns,
       CAST(sum(n) AS BIGINT) AS clean_rows, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       count(*) FILTER (WHERE n > 1) = 0 AS is_key
FROM (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM crash_restrictions) GROUP BY CRASH_ID, UNIT_NBR)
