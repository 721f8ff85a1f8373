-- Sum, count and mean of TMAX readings per station.
WITH readings AS (
    SELECT station_id, CAST(value AS BIGINT) AS value
    FROM observations
    WHERE element = 'TMAX'
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
)
SELECT station_id, CAST(sum(value) AS BIGINT) AS total, count(*) AS n,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean
FROM readings
GROUP BY station_id
