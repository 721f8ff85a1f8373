-- Mean over all stations of each month's distance from the station's own normal.
WITH readings AS (
    SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element, obs_time, received_at,
           CAST(value AS INTEGER) AS value, coalesce(q_flag, '') <> '' AS flagged
    FROM observations
    WHERE element IN ('TMIN', 'TMAX')
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
), quartiles AS (
    SELECT station_id, element, month(obs_date) AS month,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM readings GROUP BY ALL
), newest AS (
    SELECT * FROM readings WHERE station_id <> ''
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element, obs_time
                               ORDER BY received_at DESC, value DESC, flagged DESC) = 1
), daily AS (
    SELECT station_id, obs_date, element, CASE element WHEN 'TMIN' THEN min(value) ELSE max(value) END AS value
    FROM newest WHERE NOT flagged AND value <> -9999 GROUP BY station_id, obs_date, element
), monthly AS (
    SELECT d.station_id, d.element, year(obs_date) AS year, month(obs_date) AS month, avg(value) AS mean
    FROM daily d JOIN quartiles q
      ON q.station_id = d.station_id AND q.element = d.element AND q.month = month(obs_date)
    WHERE value BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
    GROUP BY ALL
), normals AS (
    SELECT station_id, element, month, avg(mean) AS normal FROM monthly
    WHERE year BETWEEN 1991 AND 2020 GROUP BY station_id, element, month HAVING count(*) >= 5
)
SELECT year, month,
       avg(mean - normal) FILTER (WHERE element = 'TMIN') AS anomaly_tmin,
       count(*) FILTER (WHERE element = 'TMIN') AS stations_tmin,
       avg(mean - normal) FILTER (WHERE element = 'TMAX') AS anomaly_tmax,
       count(*) FILTER (WHERE element = 'TMAX') AS stations_tmax
FROM monthly JOIN normals USING (station_id, element, month)
GROUP BY year, month
