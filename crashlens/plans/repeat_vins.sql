-- 17-character VINs seen in two or more distinct crashes.
SELECT VIN, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes FROM crash_units
WHERE length(VIN) = 17 GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2
