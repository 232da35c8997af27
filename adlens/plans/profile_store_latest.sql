SELECT row_key, family, arg_max(day, day) AS day, arg_max(value, day) AS value
FROM profile_store GROUP BY row_key, family
