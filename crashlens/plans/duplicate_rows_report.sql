-- Distinct raw unit rows occurring at least twice, with their number of copies.
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM crash_units GROUP BY ALL HAVING count(*) > 1
