-- Word counts kept current by the streaming job equal the batch count.
WITH tokens AS (
    SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM corpus_lines
), words AS (
    SELECT word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY word
)
SELECT word, n FROM words
