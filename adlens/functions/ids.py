"""Device-id columns of the log and the user ids derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import not_blank

# The five device-id families in priority order, with their id prefixes.
ID_FAMILIES = [("imei", "IM"), ("mac", "MAC"), ("idfa", "IDFA"), ("openudid", "OpenUDID"), ("androidid", "AndroidId")]

# Forms of each id in priority order: the raw id, then its MD5, then its SHA-1 (column suffixes).
ID_FORMS = ["", "md5", "sha1"]

# The user id of an event that carries no device id ("other").
NO_ID_USER = "其他"

# (column, prefix of the primary user id, prefix shared by the whole family), in priority order.
ID_COLUMNS = [(family + form, prefix + form, prefix) for form in ID_FORMS for family, prefix in ID_FAMILIES]


def primary_user_id() -> Column:
    """First non-blank id of the fifteen id columns, prefixed by its column's prefix; '其他' if none."""
    return F.coalesce(
        *[F.when(not_blank(F.col(c)), F.concat(F.lit(p), F.col(c))) for c, p, _ in ID_COLUMNS],
        F.lit(NO_ID_USER),
    )


def all_user_ids() -> Column:
    """Every non-blank id in priority order, each prefixed by its family prefix; equal ids kept."""
    return F.filter(
        F.array(*[F.when(not_blank(F.col(c)), F.concat(F.lit(fp), F.col(c))) for c, _, fp in ID_COLUMNS]),
        lambda x: x.isNotNull(),
    )


ID_COLUMN_NAMES = [c for c, _, _ in ID_COLUMNS]
