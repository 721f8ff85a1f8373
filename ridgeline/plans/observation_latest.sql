-- Newest version of each reading identity (station, date, element, time)
-- among valid rows: latest arrival, then largest value; with version counts.
WITH valid AS (
    SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element, obs_time,
           CAST(value AS INTEGER) AS value, received_at, source_file
    FROM observations
    WHERE station_id <> '' AND element <> '' AND value IS NOT NULL
      AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, element, obs_time
                                 ORDER BY received_at DESC, value DESC) AS rn,
           count(*) OVER (PARTITION BY station_id, obs_date, element, obs_time) AS versions
    FROM valid
)
SELECT station_id, obs_date, element, obs_time, value, received_at, source_file, versions
FROM ranked WHERE rn = 1
