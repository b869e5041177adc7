-- Rows before and after removing exact repeats, per crash table.
SELECT 'crash_units' AS table_name, CAST((SELECT count(*) FROM crash_units) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM crash_units)) AS BIGINT) AS clean_rows,
       CAST((SELECT count(*) FROM crash_units) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_units)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'crash_persons' AS table_name, CAST((SELECT count(*) FROM crash_persons) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM crash_persons)) AS BIGINT) AS clean_rows,
       CAST((SELECT count(*) FROM crash_persons) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_persons)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'crash_charges' AS table_name, CAST((SELECT count(*) FROM crash_charges) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM crash_charges)) AS BIGINT) AS clean_rows,
       CAST((SELECT count(*) FROM crash_charges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_charges)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'crash_damages' AS table_name, CAST((SELECT count(*) FROM crash_damages) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM crash_damages)) AS BIGINT) AS clean_rows,
       CAST((SELECT count(*) FROM crash_damages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_damages)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'crash_endorsements' AS table_name, CAST((SELECT count(*) FROM crash_endorsements) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM crash_endorsements)) AS BIGINT) AS clean_rows,
       CAST((SELECT count(*) FROM crash_endorsements) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_endorsements)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'crash_restrictions' AS table_name, CAST((SELECT count(*) FROM crash_restrictions) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM crash_restrictions)) AS BIGINT) AS clean_rows,
       CAST((SELECT count(*) FROM crash_restrictions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_restrictions)) AS BIGINT) AS repeated_rows
