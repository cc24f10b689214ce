-- Pieces between single spaces, empty pieces included, counted by exact text.
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) w
GROUP BY word
