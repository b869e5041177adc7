-- Clean charges per normal form of the charge text (trimmed, white-space runs as one space, upper case).
WITH c AS (SELECT DISTINCT * FROM crash_charges)
SELECT upper(regexp_replace(regexp_replace(CHARGE, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS charge,
       CAST(count(*) AS BIGINT) AS charges
FROM c GROUP BY 1
