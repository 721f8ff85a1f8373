-- Per station, the year-ordered list of (year, mean TMIN, mean TMAX).
WITH readings AS (
    SELECT station_id, element, CAST(value AS BIGINT) AS value,
           CAST(year(try_strptime(obs_date, '%Y%m%d')) AS INTEGER) AS year
    FROM observations
    WHERE element IN ('TMIN', 'TMAX')
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
), years AS (
    SELECT station_id, year,
           CAST(sum(value) FILTER (WHERE element = 'TMIN') AS DOUBLE) / count(*) FILTER (WHERE element = 'TMIN') AS mean_tmin,
           CAST(sum(value) FILTER (WHERE element = 'TMAX') AS DOUBLE) / count(*) FILTER (WHERE element = 'TMAX') AS mean_tmax
    FROM readings
    GROUP BY station_id, year
)
SELECT station_id, list({'year': year, 'mean_tmin': mean_tmin, 'mean_tmax': mean_tmax} ORDER BY year) AS series
FROM years
GROUP BY station_id
