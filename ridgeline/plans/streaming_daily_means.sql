-- Daily TMIN/TMAX means per station over readings arriving at most 72 hours
-- after the end of their day; later readings are counted as dropped.
WITH readings AS (
    SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element,
           CAST(value AS BIGINT) AS value,
           epoch_us(received_at) <= (CAST(epoch(CAST(try_strptime(obs_date, '%Y%m%d') AS DATE)) AS BIGINT) + 86400 + 72 * 3600)
                                    * CAST(1000000 AS BIGINT) AS on_time
    FROM observations
    WHERE element IN ('TMIN', 'TMAX')
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
)
SELECT station_id, obs_date,
       CAST(sum(value) FILTER (WHERE on_time AND element = 'TMIN') AS DOUBLE)
           / count(*) FILTER (WHERE on_time AND element = 'TMIN') AS mean_tmin,
       CAST(sum(value) FILTER (WHERE on_time AND element = 'TMAX') AS DOUBLE)
           / count(*) FILTER (WHERE on_time AND element = 'TMAX') AS mean_tmax,
       count(*) FILTER (WHERE NOT on_time) AS dropped
FROM readings
GROUP BY station_id, obs_date
HAVING count(*) FILTER (WHERE on_time) > 0
