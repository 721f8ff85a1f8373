-- Occurrences of every whitespace-separated token per text volume.
WITH tokens AS (
    SELECT source_file, unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM corpus_lines
)
SELECT source_file, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY source_file, word
