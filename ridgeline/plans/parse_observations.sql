-- Valid observation rows, typed.
SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element,
       CAST(value AS INTEGER) AS value, m_flag, q_flag, s_flag, obs_time, source_file, received_at
FROM observations
WHERE station_id <> '' AND element <> '' AND value IS NOT NULL
  AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
  AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
