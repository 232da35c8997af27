WITH dict_lines AS (
  SELECT f[5] AS appid, f[2] AS appname, line_no FROM (
    SELECT string_split_regex(value, '[ \t\n\x0B\f\r]') AS f, line_no FROM app_dict_lines) WHERE len(f) >= 5
), dict AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM dict_lines GROUP BY appid
)
SELECT 'APP' || (CASE WHEN (NOT (l.appname IS NULL OR regexp_matches(l.appname, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN l.appname ELSE COALESCE(d.appname, 'known') END) AS tag, CAST(count(*) AS BIGINT) AS n
FROM adlog l LEFT JOIN dict d ON l.appid = d.appid
GROUP BY ALL
