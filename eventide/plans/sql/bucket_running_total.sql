-- Position of every token in (seq, pos) order over the whole feed.
WITH lines AS (SELECT seq, any_value(line) AS line FROM word_lines GROUP BY seq),
toks AS (SELECT seq, (CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS t FROM lines),
tokens AS (SELECT seq, UNNEST(range(0, len(t))) AS pos, UNNEST(t) AS token FROM toks)
SELECT seq, CAST(pos AS INTEGER) AS pos, token AS word,
       CAST(row_number() OVER (ORDER BY seq, pos) AS BIGINT) AS total
FROM tokens
