-- Archives that had not come 30 days after their predecessors, as far as arrivals reach (less a day).
WITH arrivals AS (
    SELECT regexp_extract(archive_name, '^(.*?)([0-9]{1,18})(?:[.][^.]*)?$', 1) AS series,
           CAST(regexp_extract(archive_name, '^(.*?)([0-9]{1,18})(?:[.][^.]*)?$', 2) AS BIGINT) AS number,
           archive_name, received_at
    FROM extract_archives
    WHERE regexp_matches(archive_name, '^(.*?)([0-9]{1,18})(?:[.][^.]*)?$') AND received_at IS NOT NULL
)
SELECT a.series, a.number + 1 AS number, a.archive_name AS previous_archive, a.received_at + INTERVAL 30 DAY AS due_at
FROM arrivals a
WHERE a.received_at + INTERVAL 30 DAY < (SELECT max(received_at) - INTERVAL 1 DAY FROM arrivals)
  AND NOT EXISTS (SELECT 1 FROM arrivals b
                  WHERE b.series = a.series AND b.number = a.number + 1 AND b.received_at <= a.received_at + INTERVAL 30 DAY)
