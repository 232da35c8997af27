WITH dict_lines AS (
  SELECT f[2] AS appid, f[5] AS appname, line_no FROM (
    SELECT CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS f, line_no
    FROM app_dict_lines) WHERE len(f) >= 5
), dict AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM dict_lines GROUP BY appid
), m AS (
  SELECT CASE WHEN (NOT (l.appname IS NULL OR regexp_matches(l.appname, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN l.appname ELSE COALESCE(d.appname, 'unknown') END AS appname,
    CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END AS org_request,
    CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END AS effe_request,
    CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END AS ad_request,
    CASE WHEN requestmode IN (2, 3) AND iseffective = 1 THEN 1 ELSE 0 END AS show_sum,
    CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS click_sum,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN 1 ELSE 0 END AS bid_sum,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END AS bid_success_sum,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN l.winprice / 1000.0 ELSE 0.0 END AS ad_consumer,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN l.adpayment / 1000.0 ELSE 0.0 END AS ad_cost
  FROM adlog l LEFT JOIN dict d ON l.appid = d.appid
)
SELECT appname,
    CAST(sum(org_request) AS BIGINT) AS org_request,
    CAST(sum(effe_request) AS BIGINT) AS effe_request,
    CAST(sum(ad_request) AS BIGINT) AS ad_request,
    CAST(sum(show_sum) AS BIGINT) AS show_sum,
    CAST(sum(click_sum) AS BIGINT) AS click_sum,
    CAST(sum(bid_sum) AS BIGINT) AS bid_sum,
    CAST(sum(bid_success_sum) AS BIGINT) AS bid_success_sum,
    sum(ad_consumer) AS ad_consumer,
    sum(ad_cost) AS ad_cost
FROM m GROUP BY appname
