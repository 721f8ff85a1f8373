-- Mean TMIN and TMAX per station over valid readings (exact element,
-- integer value within 32 bits, real yyyyMMdd date).
WITH readings AS (
    SELECT station_id, element, CAST(value AS BIGINT) AS value
    FROM observations
    WHERE element IN ('TMIN', 'TMAX')
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
)
SELECT station_id,
       CAST(sum(value) FILTER (WHERE element = 'TMIN') AS DOUBLE) / count(*) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       CAST(sum(value) FILTER (WHERE element = 'TMAX') AS DOUBLE) / count(*) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM readings
GROUP BY station_id
