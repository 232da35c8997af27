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
)
SELECT sessionid, uuid, lon, lat_d AS lat FROM located
