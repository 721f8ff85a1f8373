-- The 100 most frequent words, ties by word.
WITH tokens AS (
    SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM corpus_lines
), words AS (
    SELECT word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM words ORDER BY n DESC, word LIMIT 100
