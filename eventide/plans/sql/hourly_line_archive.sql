-- Every distinct line with the UTC hour of its arrival.
SELECT strftime(received_at, '%Y%m%d%H') AS hour, line
FROM (SELECT seq, any_value(received_at) AS received_at, any_value(line) AS line FROM word_lines GROUP BY seq)
