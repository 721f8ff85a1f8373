-- Median slope between the means of a calendar month in every two years.
WITH readings AS (
    SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element,
           CAST(value AS INTEGER) AS value, source_file, received_at
    FROM observations
    WHERE element IN ('TMIN', 'TMAX')
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
), monthly AS (
    SELECT station_id, element, month(obs_date) AS m, year(obs_date) AS y, avg(value) AS mean
    FROM readings GROUP BY ALL
), slopes AS (
    SELECT a.station_id, a.element, (b.mean - a.mean) / (b.y - a.y) AS slope
    FROM monthly a JOIN monthly b
      ON b.station_id = a.station_id AND b.element = a.element AND b.m = a.m AND b.y > a.y
)
SELECT station_id,
       round(10 * median(slope) FILTER (WHERE element = 'TMIN'), 6) AS trend_tmin,
       round(10 * median(slope) FILTER (WHERE element = 'TMAX'), 6) AS trend_tmax
FROM slopes GROUP BY station_id
