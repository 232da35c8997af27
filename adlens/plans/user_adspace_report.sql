SELECT userid,
  CASE WHEN adspacetype < 10 THEN 'LC0' || CAST(adspacetype AS VARCHAR) ELSE 'LC' || CAST(adspacetype AS VARCHAR) END AS tag,
  CAST(count(*) AS BIGINT) AS n
FROM adlog GROUP BY ALL
