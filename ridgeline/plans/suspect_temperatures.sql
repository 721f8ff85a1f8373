-- Temperatures outside three interquartile ranges of their station's month.
WITH readings AS (
    SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element,
           CAST(value AS INTEGER) AS value, source_file, received_at
    FROM observations
    WHERE element IN ('TMIN', 'TMAX')
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
), quartiles AS (
    SELECT station_id, element, month(obs_date) AS month,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM readings GROUP BY ALL
), bounds AS (
    SELECT station_id, element, month, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM quartiles
)
SELECT r.*, low, high
FROM readings r JOIN bounds b ON b.station_id = r.station_id AND b.element = r.element AND b.month = month(obs_date)
WHERE value < low OR value > high
