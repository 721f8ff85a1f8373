-- Per station: year span, distinct years with TMIN / TMAX, number of readings.
WITH readings AS (
    SELECT station_id, element, year(try_strptime(obs_date, '%Y%m%d')) AS year
    FROM observations
    WHERE element IN ('TMIN', 'TMAX')
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
)
SELECT station_id,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       count(DISTINCT year) FILTER (WHERE element = 'TMIN') AS tmin_years,
       count(DISTINCT year) FILTER (WHERE element = 'TMAX') AS tmax_years,
       count(*) AS readings
FROM readings
GROUP BY station_id
