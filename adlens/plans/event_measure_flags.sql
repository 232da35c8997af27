SELECT sessionid, uuid, 'core' AS rules,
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
UNION ALL
SELECT sessionid, uuid, 'sql' AS rules,
    CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END AS org_request,
    CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END AS effe_request,
    CASE WHEN requestmode = 1 AND processnode >= 3 THEN 1 ELSE 0 END AS ad_request,
    CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END AS show_sum,
    CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS click_sum,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND ispid = 1 THEN 1 ELSE 0 END AS bid_sum,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END AS bid_success_sum,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 ELSE 0.0 END AS ad_consumer,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 ELSE 0.0 END AS ad_cost
FROM adlog
