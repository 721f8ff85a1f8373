-- Longest run of consecutive dry days per station, gaps in the record ending a run.
WITH valid AS (
    SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, obs_time, received_at,
           CAST(value AS INTEGER) AS value, coalesce(q_flag, '') <> '' AS flagged
    FROM observations
    WHERE station_id <> '' AND element = 'PRCP'
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
), newest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, obs_time
                               ORDER BY received_at DESC, value DESC, flagged DESC) = 1
), dry AS (
    SELECT station_id, obs_date FROM newest WHERE NOT flagged AND value <> -9999
    GROUP BY station_id, obs_date HAVING sum(value) = 0
), opened AS (
    SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) IS DISTINCT FROM 1 AS opens FROM dry
), runs AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY station_id ORDER BY obs_date) AS run FROM opened
), spells AS (
    SELECT station_id, min(obs_date) AS first_day, max(obs_date) AS last_day, CAST(count(*) AS INTEGER) AS days
    FROM runs GROUP BY station_id, run
)
SELECT * FROM spells QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY days DESC, first_day) = 1
