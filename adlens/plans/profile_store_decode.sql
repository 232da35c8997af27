WITH cells AS (
  SELECT DISTINCT ON (row_key, family, day) row_key, family, day, value FROM profile_store
), items AS (
  SELECT row_key, family, day, unnest(string_split_regex(value, '\),\(')) AS item FROM cells WHERE value <> ''
), norm AS (
  SELECT row_key, family, day, regexp_replace(regexp_replace(item, '^\(', ''), '\)$', '') AS item FROM items
)
SELECT row_key, family, day, regexp_extract(item, '^(.*),([0-9]+)$', 1) AS tag,
  CAST(sum(CAST(regexp_extract(item, '^(.*),([0-9]+)$', 2) AS BIGINT)) AS BIGINT) AS weight
FROM norm GROUP BY ALL
