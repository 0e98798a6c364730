-- The three word count branches with a branch column.
WITH lines AS (SELECT seq, any_value(line) AS line FROM word_lines GROUP BY seq),
toks AS (SELECT seq, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS t FROM lines),
tokens AS (SELECT seq, UNNEST(range(0, len(t))) AS pos, UNNEST(t) AS token FROM toks)
SELECT 'running' AS branch, seq, CAST(pos AS INTEGER) AS pos, token AS word,
       CAST(row_number() OVER (PARTITION BY token ORDER BY seq, pos) AS BIGINT) AS n FROM tokens
UNION ALL
SELECT 'prefixed', seq, CAST(pos AS INTEGER), 'xx_' || token,
       CAST(row_number() OVER (PARTITION BY 'xx_' || token ORDER BY seq, pos) AS BIGINT) FROM tokens
UNION ALL
SELECT 'total', seq, CAST(pos AS INTEGER), token,
       CAST(row_number() OVER (ORDER BY seq, pos) AS BIGINT) FROM tokens
