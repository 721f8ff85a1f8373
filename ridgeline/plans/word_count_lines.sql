-- Word counts as word, tab, count lines.
WITH tokens AS (
    SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM corpus_lines
), words AS (
    SELECT word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY word
)
SELECT word, word || chr(9) || CAST(n AS VARCHAR) AS line FROM words
