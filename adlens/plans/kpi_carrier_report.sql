WITH m AS (
  SELECT ispname AS ispname,
    CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END AS org_request,
    CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END AS effe_request,
    CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END AS ad_request,
    CASE WHEN requestmode IN (2, 3) AND iseffective = 1 THEN 1 ELSE 0 END AS show_sum,
    CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS click_sum,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN 1 ELSE 0 END AS bid_sum,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END AS bid_success_sum,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN winprice / 1000.0 ELSE 0.0 END AS ad_consumer,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN adpayment / 1000.0 ELSE 0.0 END AS ad_cost
  FROM adlog
)
SELECT ispname,
    CAST(sum(org_request) AS BIGINT) AS org_request,
    CAST(sum(effe_request) AS BIGINT) AS effe_request,
    CAST(sum(ad_request) AS BIGINT) AS ad_request,
    CAST(sum(show_sum) AS BIGINT) AS show_sum,
    CAST(sum(click_sum) AS BIGINT) AS click_sum,
    CAST(sum(bid_sum) AS BIGINT) AS bid_sum,
    CAST(sum(bid_success_sum) AS BIGINT) AS bid_success_sum,
    sum(ad_consumer) AS ad_consumer,
    sum(ad_cost) AS ad_cost
FROM m GROUP BY ispname
