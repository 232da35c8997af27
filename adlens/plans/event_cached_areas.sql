WITH located AS (
  SELECT * FROM (SELECT *, (CASE WHEN long1 IS NOT NULL AND regexp_matches(regexp_replace(long1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))$') THEN
      CASE WHEN regexp_replace(regexp_replace(long1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]', '') = 'NaN' THEN CAST('NaN' AS DOUBLE)
           WHEN regexp_replace(regexp_replace(long1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]', '') = 'Infinity' THEN CASE WHEN starts_with(regexp_replace(long1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END
           ELSE TRY_CAST(regexp_replace(regexp_replace(long1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END
    ELSE 0.0 END) AS lon, (CASE WHEN lat IS NOT NULL AND regexp_matches(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))$') THEN
      CASE WHEN regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]', '') = 'NaN' THEN CAST('NaN' AS DOUBLE)
           WHEN regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]', '') = 'Infinity' THEN CASE WHEN starts_with(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END
           ELSE TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END
    ELSE 0.0 END) AS lat_d FROM adlog)
  WHERE lon BETWEEN 22 AND 136 AND lat_d BETWEEN 3 AND 53
), xy AS (
  SELECT *, LEAST(CAST(floor((lon + 180.0) / 360.0 * 32768.0) AS BIGINT), 32767) AS gx, LEAST(CAST(floor((lat_d + 90.0) / 180.0 * 32768.0) AS BIGINT), 32767) AS gy FROM located
), coded AS (
  SELECT *, ((((gx >> 0) & 1) << 1) | (((gy >> 0) & 1) << 0) | (((gx >> 1) & 1) << 3) | (((gy >> 1) & 1) << 2) | (((gx >> 2) & 1) << 5) | (((gy >> 2) & 1) << 4) | (((gx >> 3) & 1) << 7) | (((gy >> 3) & 1) << 6) | (((gx >> 4) & 1) << 9) | (((gy >> 4) & 1) << 8) | (((gx >> 5) & 1) << 11) | (((gy >> 5) & 1) << 10) | (((gx >> 6) & 1) << 13) | (((gy >> 6) & 1) << 12) | (((gx >> 7) & 1) << 15) | (((gy >> 7) & 1) << 14) | (((gx >> 8) & 1) << 17) | (((gy >> 8) & 1) << 16) | (((gx >> 9) & 1) << 19) | (((gy >> 9) & 1) << 18) | (((gx >> 10) & 1) << 21) | (((gy >> 10) & 1) << 20) | (((gx >> 11) & 1) << 23) | (((gy >> 11) & 1) << 22) | (((gx >> 12) & 1) << 25) | (((gy >> 12) & 1) << 24) | (((gx >> 13) & 1) << 27) | (((gy >> 13) & 1) << 26) | (((gx >> 14) & 1) << 29) | (((gy >> 14) & 1) << 28)) AS code FROM xy
), cells AS (
  SELECT *, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 25) & 31) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 0) & 31) AS INTEGER) + 1, 1) AS geohash FROM coded
)
SELECT c.sessionid, c.uuid, c.geohash, g.areas FROM cells c LEFT JOIN geo_cache g ON c.geohash = g.geohash
