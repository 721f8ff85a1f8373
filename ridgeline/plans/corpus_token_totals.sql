-- Lines, lines without a token, tokens and distinct tokens of the corpus.
WITH per_line AS (
    SELECT list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '') AS toks FROM corpus_lines
)
SELECT count(*) AS lines,
       count(*) FILTER (WHERE len(toks) = 0) AS empty_lines,
       CAST(sum(len(toks)) AS BIGINT) AS tokens,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(toks) AS w FROM per_line)) AS words
FROM per_line
