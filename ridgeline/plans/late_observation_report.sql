-- Per delivery file: rows, rows arriving more than 48 hours after the end of
-- their day, and the largest such lateness in whole days.
WITH r AS (
    SELECT source_file,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
                THEN epoch_us(received_at)
                     - (CAST(epoch(CAST(try_strptime(obs_date, '%Y%m%d') AS DATE)) AS BIGINT) + 86400) * 1000000
           END AS late_us
    FROM observations
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE late_us > CAST(172800000000 AS BIGINT)) AS late_rows,
       CAST(max(floor(late_us / 86400000000.0)) FILTER (WHERE late_us > CAST(172800000000 AS BIGINT)) AS INTEGER) AS max_late_days
FROM r
GROUP BY source_file
