-- One row per station and day from the newest version of each reading.
WITH valid AS (
    SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element, obs_time, received_at,
           CAST(value AS INTEGER) AS value, coalesce(q_flag, '') <> '' AS flagged
    FROM observations
    WHERE station_id <> '' AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
), newest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element, obs_time
                               ORDER BY received_at DESC, value DESC, flagged DESC) = 1
)
SELECT station_id, obs_date,
       max(value) FILTER (WHERE element = 'TMAX') AS tmax,
       min(value) FILTER (WHERE element = 'TMIN') AS tmin,
       CAST(sum(value) FILTER (WHERE element = 'PRCP') AS BIGINT) AS prcp,
       CAST(sum(value) FILTER (WHERE element = 'SNOW') AS BIGINT) AS snow,
       max(value) FILTER (WHERE element = 'SNWD') AS snwd
FROM newest
WHERE NOT flagged AND value <> -9999
GROUP BY station_id, obs_date
