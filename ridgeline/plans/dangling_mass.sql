-- Uniform rank held by dangling pages and by dead targets.
WITH lines AS (
    SELECT line FROM link_lists WHERE position('~~' IN line) > 0
), split AS (
    SELECT substr(line, 1, position('~~' IN line) - 1) AS page,
           trim(substr(line, position('~~' IN line) + 2), ' ' || chr(9)) AS rest
    FROM lines
), kept AS (
    SELECT page, regexp_extract(rest, '(?s)^\[(.*)\](?:~~.*)?$', 1) AS body
    FROM split
    WHERE page <> '' AND regexp_full_match(rest, '(?s)\[.*\](~~.*)?')
), pairs AS (
    SELECT page, unnest(CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, ', ') END) AS dst
    FROM kept
), adj AS (
    SELECT k.page, coalesce(list(DISTINCT p.dst ORDER BY p.dst) FILTER (WHERE p.dst IS NOT NULL), []::VARCHAR[]) AS links
    FROM (SELECT DISTINCT page FROM kept) k LEFT JOIN pairs p ON p.page = k.page
    GROUP BY k.page
), edges AS (
    SELECT DISTINCT page AS src, dst FROM pairs
), outdeg AS (
    SELECT src, count(*) AS out_degree FROM edges GROUP BY src
), verts AS (
    SELECT page FROM adj UNION SELECT dst FROM edges
), kinds AS (
    SELECT v.page,
           CASE WHEN o.src IS NOT NULL THEN 'linked'
                WHEN a.page IS NOT NULL THEN 'dangling'
                ELSE 'dead' END AS kind
    FROM verts v LEFT JOIN outdeg o ON o.src = v.page LEFT JOIN adj a ON a.page = v.page
), ids AS (
    SELECT page, CAST(row_number() OVER (ORDER BY page) - 1 AS BIGINT) AS id FROM verts
), n AS (
    SELECT CAST(count(*) AS DOUBLE) AS n_all,
           CAST(count(*) FILTER (WHERE kind <> 'dead') AS DOUBLE) AS n_pages
    FROM kinds
)
SELECT coalesce(sum(1.0 / (SELECT n_all FROM n)) FILTER (WHERE kind = 'dangling'), 0.0) AS dangling_mass, coalesce(sum(1.0 / (SELECT n_all FROM n)) FILTER (WHERE kind = 'dead'), 0.0) AS dead_mass FROM kinds
