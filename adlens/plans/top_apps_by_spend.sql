WITH dict_lines AS (
  SELECT f[2] AS appid, f[5] AS appname, line_no FROM (
    SELECT CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS f, line_no
    FROM app_dict_lines) WHERE len(f) >= 5
), dict AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM dict_lines GROUP BY appid
), named AS (
  SELECT CASE WHEN (NOT (l.appname IS NULL OR regexp_matches(l.appname, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN l.appname ELSE COALESCE(d.appname, 'unknown') END AS appname,
    CASE WHEN l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1 AND l.adorderid <> 0 THEN l.winprice ELSE 0.0 END AS w
  FROM adlog l LEFT JOIN dict d ON l.appid = d.appid
), t AS (
  SELECT appname, sum(w) AS total FROM named GROUP BY appname
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, appname ASC) AS INTEGER) AS rank, appname, total / 1000.0 AS ad_consumer
FROM t ORDER BY total DESC, appname ASC LIMIT 20
