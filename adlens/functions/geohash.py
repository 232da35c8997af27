"""Geohash cells as column expressions (no UDF), the key of the business-area cache."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash(lat: Column, lon: Column, precision: int = 6) -> Column:
    """Standard base-32 geohash of (lat, lon) with ``precision`` characters.

    The cell grid has 2^lon_bits columns and 2^lat_bits rows; bits are interleaved from the top,
    longitude first, and every five bits pick one alphabet character.
    """
    total_bits = 5 * precision
    lon_bits = (total_bits + 1) // 2
    lat_bits = total_bits // 2
    x = F.least(F.floor((lon + 180.0) / 360.0 * float(2 ** lon_bits)), F.lit(2 ** lon_bits - 1)).cast("long")
    y = F.least(F.floor((lat + 90.0) / 180.0 * float(2 ** lat_bits)), F.lit(2 ** lat_bits - 1)).cast("long")
    # Bit i from the top of the interleaved code comes from longitude when i is even.
    code = F.lit(0).cast("long")
    lon_i, lat_i = lon_bits - 1, lat_bits - 1
    for i in range(total_bits):
        out_shift = total_bits - 1 - i
        if i % 2 == 0:
            bit = F.shiftright(x, lon_i).bitwiseAND(1)
            lon_i -= 1
        else:
            bit = F.shiftright(y, lat_i).bitwiseAND(1)
            lat_i -= 1
        code = code.bitwiseOR(F.shiftleft(bit, out_shift))
    chars = [
        F.substring(F.lit(GEOHASH_ALPHABET), F.shiftright(code, total_bits - 5 * (k + 1)).bitwiseAND(31).cast("int") + 1, 1)
        for k in range(precision)
    ]
    return F.concat(*chars)


def geohash_centre(cell: Column, precision: int = 6) -> tuple[Column, Column]:
    """(lat, lon) of the middle of a valid cell of ``precision`` characters."""
    # A character has three bits of one coordinate and two of the other; longitude has three in the first, third and so on.
    three = "".join(str(d >> 2 & 4 | d >> 1 & 2 | d & 1) for d in range(32))
    two = "".join(str(d >> 2 & 2 | d >> 1 & 1) for d in range(32))

    def middle(longer: int, low: float, span: float) -> Column:
        """The share of ``span`` up to the middle of the cell; ``longer`` is the first character with three bits."""
        value, bits = F.lit(0.5), sum(3 if k % 2 == longer else 2 for k in range(precision))
        left = bits
        for k in range(precision):
            wide = k % 2 == longer
            left -= 3 if wide else 2
            digit = F.translate(F.substring(cell, k + 1, 1), GEOHASH_ALPHABET, three if wide else two)
            value = value + digit.cast("int") * 2 ** left
        return value * (span / 2 ** bits) + low

    return middle(1, -90.0, 180.0), middle(0, -180.0, 360.0)
