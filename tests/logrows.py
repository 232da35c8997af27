"""Build small typed logs for tests: every column defaults to '' or 0, tests set what they need."""

from adlens.schema import LOG_FIELDS, LOG_SCHEMA


def log_df(spark, rows):
    full = []
    for r in rows:
        rec = []
        for name, kind in LOG_FIELDS:
            default = "" if kind == "string" else (0 if kind == "int" else 0.0)
            rec.append(r.get(name, default))
        full.append(tuple(rec))
    return spark.createDataFrame(full, LOG_SCHEMA)
