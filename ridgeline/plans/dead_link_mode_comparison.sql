-- Ten-step ranks of every vertex under the three dead-link treatments.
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
r10 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_all FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM c10 WHERE kind <> 'linked') / (SELECT n_all FROM n)) AS rank, prev FROM c10),
lr0 AS (SELECT page, kind, 1.0 / (SELECT n_pages FROM n) AS rank, CAST(NULL AS DOUBLE) AS prev FROM kinds),
lc1 AS MATERIALIZED (SELECT k.page, k.kind, lr0.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN lr0 ON lr0.page = k.page LEFT JOIN (SELECT e.dst, sum(lr0.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN lr0 ON lr0.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
lr1 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_pages FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM lc1 WHERE kind = 'dangling') / (SELECT n_pages FROM n)) AS rank, prev FROM lc1),
lc2 AS MATERIALIZED (SELECT k.page, k.kind, lr1.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN lr1 ON lr1.page = k.page LEFT JOIN (SELECT e.dst, sum(lr1.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN lr1 ON lr1.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
lr2 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_pages FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM lc2 WHERE kind = 'dangling') / (SELECT n_pages FROM n)) AS rank, prev FROM lc2),
lc3 AS MATERIALIZED (SELECT k.page, k.kind, lr2.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN lr2 ON lr2.page = k.page LEFT JOIN (SELECT e.dst, sum(lr2.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN lr2 ON lr2.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
lr3 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_pages FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM lc3 WHERE kind = 'dangling') / (SELECT n_pages FROM n)) AS rank, prev FROM lc3),
lc4 AS MATERIALIZED (SELECT k.page, k.kind, lr3.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN lr3 ON lr3.page = k.page LEFT JOIN (SELECT e.dst, sum(lr3.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN lr3 ON lr3.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
lr4 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_pages FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM lc4 WHERE kind = 'dangling') / (SELECT n_pages FROM n)) AS rank, prev FROM lc4),
lc5 AS MATERIALIZED (SELECT k.page, k.kind, lr4.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN lr4 ON lr4.page = k.page LEFT JOIN (SELECT e.dst, sum(lr4.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN lr4 ON lr4.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
lr5 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_pages FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM lc5 WHERE kind = 'dangling') / (SELECT n_pages FROM n)) AS rank, prev FROM lc5),
lc6 AS MATERIALIZED (SELECT k.page, k.kind, lr5.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN lr5 ON lr5.page = k.page LEFT JOIN (SELECT e.dst, sum(lr5.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN lr5 ON lr5.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
lr6 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_pages FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM lc6 WHERE kind = 'dangling') / (SELECT n_pages FROM n)) AS rank, prev FROM lc6),
lc7 AS MATERIALIZED (SELECT k.page, k.kind, lr6.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN lr6 ON lr6.page = k.page LEFT JOIN (SELECT e.dst, sum(lr6.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN lr6 ON lr6.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
lr7 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_pages FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM lc7 WHERE kind = 'dangling') / (SELECT n_pages FROM n)) AS rank, prev FROM lc7),
lc8 AS MATERIALIZED (SELECT k.page, k.kind, lr7.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN lr7 ON lr7.page = k.page LEFT JOIN (SELECT e.dst, sum(lr7.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN lr7 ON lr7.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
lr8 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_pages FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM lc8 WHERE kind = 'dangling') / (SELECT n_pages FROM n)) AS rank, prev FROM lc8),
lc9 AS MATERIALIZED (SELECT k.page, k.kind, lr8.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN lr8 ON lr8.page = k.page LEFT JOIN (SELECT e.dst, sum(lr8.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN lr8 ON lr8.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
lr9 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_pages FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM lc9 WHERE kind = 'dangling') / (SELECT n_pages FROM n)) AS rank, prev FROM lc9),
lc10 AS MATERIALIZED (SELECT k.page, k.kind, lr9.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN lr9 ON lr9.page = k.page LEFT JOIN (SELECT e.dst, sum(lr9.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN lr9 ON lr9.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
lr10 AS MATERIALIZED (SELECT page, kind, 0.15 / (SELECT n_pages FROM n) + 0.85 * (c + (SELECT coalesce(sum(prev), 0.0) FROM lc10 WHERE kind = 'dangling') / (SELECT n_pages FROM n)) AS rank, prev FROM lc10),
dr0 AS (SELECT page, kind, CASE WHEN kind = 'dead' THEN 0.0 ELSE 1.0 / (SELECT n_pages FROM n) END AS rank, CAST(NULL AS DOUBLE) AS prev FROM kinds),
dc1 AS MATERIALIZED (SELECT k.page, k.kind, dr0.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN dr0 ON dr0.page = k.page LEFT JOIN (SELECT e.dst, sum(dr0.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN dr0 ON dr0.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
dr1 AS MATERIALIZED (SELECT page, kind, CASE WHEN kind = 'dead' THEN 0.0 ELSE 0.15 / (SELECT n_pages FROM n) + 0.85 * c + ((SELECT coalesce(sum(prev), 0.0) FROM dc1 WHERE kind = 'dangling') + (SELECT coalesce(sum(0.15 / (SELECT n_pages FROM n) + 0.85 * c), 0.0) FROM dc1 WHERE kind = 'dead')) / (SELECT n_pages FROM n) END AS rank, prev FROM dc1),
dc2 AS MATERIALIZED (SELECT k.page, k.kind, dr1.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN dr1 ON dr1.page = k.page LEFT JOIN (SELECT e.dst, sum(dr1.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN dr1 ON dr1.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
dr2 AS MATERIALIZED (SELECT page, kind, CASE WHEN kind = 'dead' THEN 0.0 ELSE 0.15 / (SELECT n_pages FROM n) + 0.85 * c + ((SELECT coalesce(sum(prev), 0.0) FROM dc2 WHERE kind = 'dangling') + (SELECT coalesce(sum(0.15 / (SELECT n_pages FROM n) + 0.85 * c), 0.0) FROM dc2 WHERE kind = 'dead')) / (SELECT n_pages FROM n) END AS rank, prev FROM dc2),
dc3 AS MATERIALIZED (SELECT k.page, k.kind, dr2.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN dr2 ON dr2.page = k.page LEFT JOIN (SELECT e.dst, sum(dr2.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN dr2 ON dr2.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
dr3 AS MATERIALIZED (SELECT page, kind, CASE WHEN kind = 'dead' THEN 0.0 ELSE 0.15 / (SELECT n_pages FROM n) + 0.85 * c + ((SELECT coalesce(sum(prev), 0.0) FROM dc3 WHERE kind = 'dangling') + (SELECT coalesce(sum(0.15 / (SELECT n_pages FROM n) + 0.85 * c), 0.0) FROM dc3 WHERE kind = 'dead')) / (SELECT n_pages FROM n) END AS rank, prev FROM dc3),
dc4 AS MATERIALIZED (SELECT k.page, k.kind, dr3.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN dr3 ON dr3.page = k.page LEFT JOIN (SELECT e.dst, sum(dr3.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN dr3 ON dr3.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
dr4 AS MATERIALIZED (SELECT page, kind, CASE WHEN kind = 'dead' THEN 0.0 ELSE 0.15 / (SELECT n_pages FROM n) + 0.85 * c + ((SELECT coalesce(sum(prev), 0.0) FROM dc4 WHERE kind = 'dangling') + (SELECT coalesce(sum(0.15 / (SELECT n_pages FROM n) + 0.85 * c), 0.0) FROM dc4 WHERE kind = 'dead')) / (SELECT n_pages FROM n) END AS rank, prev FROM dc4),
dc5 AS MATERIALIZED (SELECT k.page, k.kind, dr4.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN dr4 ON dr4.page = k.page LEFT JOIN (SELECT e.dst, sum(dr4.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN dr4 ON dr4.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
dr5 AS MATERIALIZED (SELECT page, kind, CASE WHEN kind = 'dead' THEN 0.0 ELSE 0.15 / (SELECT n_pages FROM n) + 0.85 * c + ((SELECT coalesce(sum(prev), 0.0) FROM dc5 WHERE kind = 'dangling') + (SELECT coalesce(sum(0.15 / (SELECT n_pages FROM n) + 0.85 * c), 0.0) FROM dc5 WHERE kind = 'dead')) / (SELECT n_pages FROM n) END AS rank, prev FROM dc5),
dc6 AS MATERIALIZED (SELECT k.page, k.kind, dr5.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN dr5 ON dr5.page = k.page LEFT JOIN (SELECT e.dst, sum(dr5.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN dr5 ON dr5.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
dr6 AS MATERIALIZED (SELECT page, kind, CASE WHEN kind = 'dead' THEN 0.0 ELSE 0.15 / (SELECT n_pages FROM n) + 0.85 * c + ((SELECT coalesce(sum(prev), 0.0) FROM dc6 WHERE kind = 'dangling') + (SELECT coalesce(sum(0.15 / (SELECT n_pages FROM n) + 0.85 * c), 0.0) FROM dc6 WHERE kind = 'dead')) / (SELECT n_pages FROM n) END AS rank, prev FROM dc6),
dc7 AS MATERIALIZED (SELECT k.page, k.kind, dr6.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN dr6 ON dr6.page = k.page LEFT JOIN (SELECT e.dst, sum(dr6.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN dr6 ON dr6.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
dr7 AS MATERIALIZED (SELECT page, kind, CASE WHEN kind = 'dead' THEN 0.0 ELSE 0.15 / (SELECT n_pages FROM n) + 0.85 * c + ((SELECT coalesce(sum(prev), 0.0) FROM dc7 WHERE kind = 'dangling') + (SELECT coalesce(sum(0.15 / (SELECT n_pages FROM n) + 0.85 * c), 0.0) FROM dc7 WHERE kind = 'dead')) / (SELECT n_pages FROM n) END AS rank, prev FROM dc7),
dc8 AS MATERIALIZED (SELECT k.page, k.kind, dr7.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN dr7 ON dr7.page = k.page LEFT JOIN (SELECT e.dst, sum(dr7.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN dr7 ON dr7.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
dr8 AS MATERIALIZED (SELECT page, kind, CASE WHEN kind = 'dead' THEN 0.0 ELSE 0.15 / (SELECT n_pages FROM n) + 0.85 * c + ((SELECT coalesce(sum(prev), 0.0) FROM dc8 WHERE kind = 'dangling') + (SELECT coalesce(sum(0.15 / (SELECT n_pages FROM n) + 0.85 * c), 0.0) FROM dc8 WHERE kind = 'dead')) / (SELECT n_pages FROM n) END AS rank, prev FROM dc8),
dc9 AS MATERIALIZED (SELECT k.page, k.kind, dr8.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN dr8 ON dr8.page = k.page LEFT JOIN (SELECT e.dst, sum(dr8.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN dr8 ON dr8.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
dr9 AS MATERIALIZED (SELECT page, kind, CASE WHEN kind = 'dead' THEN 0.0 ELSE 0.15 / (SELECT n_pages FROM n) + 0.85 * c + ((SELECT coalesce(sum(prev), 0.0) FROM dc9 WHERE kind = 'dangling') + (SELECT coalesce(sum(0.15 / (SELECT n_pages FROM n) + 0.85 * c), 0.0) FROM dc9 WHERE kind = 'dead')) / (SELECT n_pages FROM n) END AS rank, prev FROM dc9),
dc10 AS MATERIALIZED (SELECT k.page, k.kind, dr9.rank AS prev, coalesce(s.c, 0.0) AS c FROM kinds k JOIN dr9 ON dr9.page = k.page LEFT JOIN (SELECT e.dst, sum(dr9.rank / CAST(o.out_degree AS DOUBLE)) AS c FROM edges e JOIN outdeg o ON o.src = e.src JOIN dr9 ON dr9.page = e.src GROUP BY e.dst) s ON s.dst = k.page),
dr10 AS MATERIALIZED (SELECT page, kind, CASE WHEN kind = 'dead' THEN 0.0 ELSE 0.15 / (SELECT n_pages FROM n) + 0.85 * c + ((SELECT coalesce(sum(prev), 0.0) FROM dc10 WHERE kind = 'dangling') + (SELECT coalesce(sum(0.15 / (SELECT n_pages FROM n) + 0.85 * c), 0.0) FROM dc10 WHERE kind = 'dead')) / (SELECT n_pages FROM n) END AS rank, prev FROM dc10)
SELECT r10.page, r10.rank AS rank_vertex, lr10.rank AS rank_leak, CASE WHEN dr10.kind = 'dead' THEN NULL ELSE dr10.rank END AS rank_redistribute FROM r10 JOIN lr10 ON lr10.page = r10.page JOIN dr10 ON dr10.page = r10.page
