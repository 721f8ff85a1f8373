-- Rows, distinct stations and non-integer values per element as written.
SELECT element, count(*) AS rows, count(DISTINCT station_id) AS stations,
       count(*) FILTER (WHERE value IS NULL OR NOT regexp_full_match(value, '-?[0-9]+')
                        OR TRY_CAST(value AS INTEGER) IS NULL) AS bad_values
FROM observations
GROUP BY element
