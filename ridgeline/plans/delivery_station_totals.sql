-- Per delivery file and station: 64-bit sums and counts of TMIN and TMAX readings.
WITH readings AS (
    SELECT source_file, station_id, element, CAST(value AS BIGINT) AS value
    FROM observations
    WHERE element IN ('TMIN', 'TMAX')
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
)
SELECT source_file, station_id,
       CAST(coalesce(sum(value) FILTER (WHERE element = 'TMIN'), 0) AS BIGINT) AS tmin_sum,
       count(*) FILTER (WHERE element = 'TMIN') AS tmin_count,
       CAST(coalesce(sum(value) FILTER (WHERE element = 'TMAX'), 0) AS BIGINT) AS tmax_sum,
       count(*) FILTER (WHERE element = 'TMAX') AS tmax_count
FROM readings
GROUP BY source_file, station_id
