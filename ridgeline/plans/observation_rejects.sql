-- Rows failing validation with the first failing check.
WITH r AS (
    SELECT station_id, obs_date, element, value, source_file, received_at,
           CASE WHEN element IS NULL OR value IS NULL THEN 'short_row'
                WHEN obs_date IS NULL OR NOT regexp_full_match(obs_date, '[0-9]{8}')
                     OR try_strptime(obs_date, '%Y%m%d') IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(value, '-?[0-9]+') OR TRY_CAST(value AS INTEGER) IS NULL THEN 'bad_value'
           END AS reason
    FROM observations
)
SELECT * FROM r WHERE reason IS NOT NULL
