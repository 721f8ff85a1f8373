-- The 20 words of each volume with the highest n * ln(volumes / volumes with the word).
WITH tokens AS (
    SELECT source_file, unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM corpus_lines
), counts AS (
    SELECT source_file, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY source_file, word
), spread AS (
    SELECT word, count(*) AS volumes FROM counts GROUP BY word
), scored AS (
    SELECT source_file, word, n, volumes,
           n * ln((SELECT count(DISTINCT source_file) FROM counts) / CAST(volumes AS DOUBLE)) AS score
    FROM counts JOIN spread USING (word)
)
SELECT source_file, word, n, volumes, score,
       CAST(row_number() OVER (PARTITION BY source_file ORDER BY round(score, 9) DESC, n DESC, word) AS INTEGER) AS pos
FROM scored
QUALIFY pos <= 20
