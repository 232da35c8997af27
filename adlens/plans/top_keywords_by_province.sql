WITH k AS (
  SELECT provincename, unnest(string_split(keywords, '|')) AS w FROM adlog WHERE keywords IS NOT NULL
), t AS (
  SELECT provincename, 'K' || w AS tag FROM k
  WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8
    AND w NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
), c AS (
  SELECT provincename, tag, count(*) AS n FROM t GROUP BY provincename, tag
), r AS (
  SELECT provincename, CAST(row_number() OVER (PARTITION BY provincename ORDER BY n DESC, tag) AS INTEGER) AS rank,
         tag, n
  FROM c
)
SELECT provincename, rank, tag, n FROM r WHERE rank <= 10
