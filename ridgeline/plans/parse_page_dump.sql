-- Dump lines split at the first colon into page name and html.
SELECT line_id, substr(line, 1, position(':' IN line) - 1) AS page, substr(line, position(':' IN line) + 1) AS html
FROM page_dump
WHERE position(':' IN line) > 0
