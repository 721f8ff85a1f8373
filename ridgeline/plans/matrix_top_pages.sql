-- The 100 best pages of the matrix PageRank, by rank rounded to 9 places, ties by name.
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
, r0 AS (SELECT page, kind, 1.0 / (SELECT n_all FROM n) AS rank, CAST(NULL AS DOUBLE) AS prev FROM kinds),
c1 AS MATERIALIZED (SELECT k.page, k.kind, r0.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN r0 ON r0.page = k.page LEFT JOIN (SELECT e.dst, sum(r0.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN r0 ON r0.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
r1 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_all FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM c1 WHERE kind <> 'linked') / (SELECT n_all FROM n)) AS rank, prev FROM c1),
c2 AS MATERIALIZED (SELECT k.page, k.kind, r1.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN r1 ON r1.page = k.page LEFT JOIN (SELECT e.dst, sum(r1.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN r1 ON r1.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
r2 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_all FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM c2 WHERE kind <> 'linked') / (SELECT n_all FROM n)) AS rank, prev FROM c2),
c3 AS MATERIALIZED (SELECT k.page, k.kind, r2.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN r2 ON r2.page = k.page LEFT JOIN (SELECT e.dst, sum(r2.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN r2 ON r2.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
r3 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_all FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM c3 WHERE kind <> 'linked') / (SELECT n_all FROM n)) AS rank, prev FROM c3),
c4 AS MATERIALIZED (SELECT k.page, k.kind, r3.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN r3 ON r3.page = k.page LEFT JOIN (SELECT e.dst, sum(r3.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN r3 ON r3.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
r4 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_all FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM c4 WHERE kind <> 'linked') / (SELECT n_all FROM n)) AS rank, prev FROM c4),
c5 AS MATERIALIZED (SELECT k.page, k.kind, r4.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN r4 ON r4.page = k.page LEFT JOIN (SELECT e.dst, sum(r4.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN r4 ON r4.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
r5 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_all FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM c5 WHERE kind <> 'linked') / (SELECT n_all FROM n)) AS rank, prev FROM c5),
c6 AS MATERIALIZED (SELECT k.page, k.kind, r5.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN r5 ON r5.page = k.page LEFT JOIN (SELECT e.dst, sum(r5.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN r5 ON r5.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
r6 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_all FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM c6 WHERE kind <> 'linked') / (SELECT n_all FROM n)) AS rank, prev FROM c6),
c7 AS MATERIALIZED (SELECT k.page, k.kind, r6.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN r6 ON r6.page = k.page LEFT JOIN (SELECT e.dst, sum(r6.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN r6 ON r6.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
r7 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_all FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM c7 WHERE kind <> 'linked') / (SELECT n_all FROM n)) AS rank, prev FROM c7),
c8 AS MATERIALIZED (SELECT k.page, k.kind, r7.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN r7 ON r7.page = k.page LEFT JOIN (SELECT e.dst, sum(r7.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN r7 ON r7.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
r8 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_all FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM c8 WHERE kind <> 'linked') / (SELECT n_all FROM n)) AS rank, prev FROM c8),
c9 AS MATERIALIZED (SELECT k.page, k.kind, r8.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN r8 ON r8.page = k.page LEFT JOIN (SELECT e.dst, sum(r8.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN r8 ON r8.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
r9 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_all FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM c9 WHERE kind <> 'linked') / (SELECT n_all FROM n)) AS rank, prev FROM c9),
c10 AS MATERIALIZED (SELECT k.page, k.kind, r9.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN r9 ON r9.page = k.page LEFT JOIN (SELECT e.dst, sum(r9.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN r9 ON r9.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
r10 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_all FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM c10 WHERE kind <> 'linked') / (SELECT n_all FROM n)) AS rank, prev FROM c10)
SELECT CAST(row_number() OVER (ORDER BY round(rank, 9) DESC, page) AS INTEGER) AS pos, page, rank FROM r10 ORDER BY round(rank, 9) DESC, page LIMIT 100
