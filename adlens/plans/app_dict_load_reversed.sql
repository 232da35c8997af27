WITH dict_lines AS (
  SELECT f[5] AS appid, f[2] AS appname, line_no FROM (
    SELECT string_split_regex(value, '[ \t\n\x0B\f\r]') AS f, line_no FROM app_dict_lines) WHERE len(f) >= 5
), dict AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM dict_lines GROUP BY appid
)
SELECT appid, appname FROM dict
