SELECT * FROM (SELECT COALESCE(CASE WHEN (NOT (imei IS NULL OR regexp_matches(imei, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IM' || imei END, CASE WHEN (NOT (mac IS NULL OR regexp_matches(mac, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'MAC' || mac END, CASE WHEN (NOT (idfa IS NULL OR regexp_matches(idfa, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IDFA' || idfa END, CASE WHEN (NOT (openudid IS NULL OR regexp_matches(openudid, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'OpenUDID' || openudid END, CASE WHEN (NOT (androidid IS NULL OR regexp_matches(androidid, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'AndroidId' || androidid END, CASE WHEN (NOT (imeimd5 IS NULL OR regexp_matches(imeimd5, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IMmd5' || imeimd5 END, CASE WHEN (NOT (macmd5 IS NULL OR regexp_matches(macmd5, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'MACmd5' || macmd5 END, CASE WHEN (NOT (idfamd5 IS NULL OR regexp_matches(idfamd5, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IDFAmd5' || idfamd5 END, CASE WHEN (NOT (openudidmd5 IS NULL OR regexp_matches(openudidmd5, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'OpenUDIDmd5' || openudidmd5 END, CASE WHEN (NOT (androididmd5 IS NULL OR regexp_matches(androididmd5, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'AndroidIdmd5' || androididmd5 END, CASE WHEN (NOT (imeisha1 IS NULL OR regexp_matches(imeisha1, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IMsha1' || imeisha1 END, CASE WHEN (NOT (macsha1 IS NULL OR regexp_matches(macsha1, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'MACsha1' || macsha1 END, CASE WHEN (NOT (idfasha1 IS NULL OR regexp_matches(idfasha1, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IDFAsha1' || idfasha1 END, CASE WHEN (NOT (openudidsha1 IS NULL OR regexp_matches(openudidsha1, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'OpenUDIDsha1' || openudidsha1 END, CASE WHEN (NOT (androididsha1 IS NULL OR regexp_matches(androididsha1, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'AndroidIdsha1' || androididsha1 END, '其他') AS user_id, CASE WHEN adspacetype BETWEEN 1 AND 9 THEN 'LC0' || CAST(adspacetype AS VARCHAR) WHEN adspacetype >= 10 THEN 'LC' || CAST(adspacetype AS VARCHAR) END AS tag, 1 AS weight FROM adlog) WHERE tag IS NOT NULL
UNION ALL
SELECT * FROM (SELECT COALESCE(CASE WHEN (NOT (imei IS NULL OR regexp_matches(imei, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IM' || imei END, CASE WHEN (NOT (mac IS NULL OR regexp_matches(mac, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'MAC' || mac END, CASE WHEN (NOT (idfa IS NULL OR regexp_matches(idfa, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IDFA' || idfa END, CASE WHEN (NOT (openudid IS NULL OR regexp_matches(openudid, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'OpenUDID' || openudid END, CASE WHEN (NOT (androidid IS NULL OR regexp_matches(androidid, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'AndroidId' || androidid END, CASE WHEN (NOT (imeimd5 IS NULL OR regexp_matches(imeimd5, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IMmd5' || imeimd5 END, CASE WHEN (NOT (macmd5 IS NULL OR regexp_matches(macmd5, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'MACmd5' || macmd5 END, CASE WHEN (NOT (idfamd5 IS NULL OR regexp_matches(idfamd5, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IDFAmd5' || idfamd5 END, CASE WHEN (NOT (openudidmd5 IS NULL OR regexp_matches(openudidmd5, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'OpenUDIDmd5' || openudidmd5 END, CASE WHEN (NOT (androididmd5 IS NULL OR regexp_matches(androididmd5, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'AndroidIdmd5' || androididmd5 END, CASE WHEN (NOT (imeisha1 IS NULL OR regexp_matches(imeisha1, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IMsha1' || imeisha1 END, CASE WHEN (NOT (macsha1 IS NULL OR regexp_matches(macsha1, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'MACsha1' || macsha1 END, CASE WHEN (NOT (idfasha1 IS NULL OR regexp_matches(idfasha1, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'IDFAsha1' || idfasha1 END, CASE WHEN (NOT (openudidsha1 IS NULL OR regexp_matches(openudidsha1, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'OpenUDIDsha1' || openudidsha1 END, CASE WHEN (NOT (androididsha1 IS NULL OR regexp_matches(androididsha1, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'AndroidIdsha1' || androididsha1 END, '其他') AS user_id, CASE WHEN (NOT (adspacetypename IS NULL OR regexp_matches(adspacetypename, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))) THEN 'LN' || adspacetypename END AS tag, 1 AS weight FROM adlog) WHERE tag IS NOT NULL
