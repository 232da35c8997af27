SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS cn FROM adlog GROUP BY provincename, cityname
