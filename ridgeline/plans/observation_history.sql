-- Versions of each reading with the time in which they held.
WITH valid AS (
    SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element, obs_time,
           CAST(value AS INTEGER) AS value, nullif(q_flag, '') AS q_flag, received_at
    FROM observations
    WHERE station_id <> '' AND element <> '' AND value IS NOT NULL
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
), deliveries AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element, obs_time, received_at
                               ORDER BY value DESC, q_flag DESC NULLS LAST) = 1
), compared AS (
    SELECT *, row_number() OVER w AS n, lag(value) OVER w AS value_before, lag(q_flag) OVER w AS flag_before
    FROM deliveries WINDOW w AS (PARTITION BY station_id, obs_date, element, obs_time ORDER BY received_at)
)
SELECT station_id, obs_date, element, obs_time, value, q_flag, received_at AS known_from,
       lead(received_at) OVER (PARTITION BY station_id, obs_date, element, obs_time ORDER BY received_at) AS known_to
FROM compared
WHERE n = 1 OR value <> value_before OR q_flag IS DISTINCT FROM flag_before
