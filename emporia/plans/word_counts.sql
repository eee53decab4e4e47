-- Token counts (DuckDB dialect): lines split on single spaces keeping leading
-- and inner empty tokens and dropping trailing ones; an empty line is one empty
-- token, a line of spaces none.
WITH t AS (
    SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM word_lines
)
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w
