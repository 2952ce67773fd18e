"""Geohash cells as pure column arithmetic.

A geohash of ``n`` characters has ``5n`` bits alternating longitude and
latitude, longitude first; each bit halves the current interval and a value
on the midpoint goes to the upper half.  With ``b`` bits per axis the result
of the halving is the index ``q`` of the cell of width ``range / 2^b`` that
holds the value.  We compute ``q`` by scaling, then correct it by comparing
with the exact cell edges (dyadic multiples of the range, hence exact
doubles), interleave the two indices with shift-and-mask steps and write
the code in base 32 through the geohash alphabet.

The work is split over a few projections so that every step refers to the
previous step's columns instead of repeating its expression; the generated
code then stays small and linear in the number of bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _scaled_index(value: Column, low: float, span: float, bits: int) -> Column:
    return F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(1 << bits)))


def _corrected_index(value: Column, q: Column, low: float, span: float, bits: int) -> Column:
    width = span / float(1 << bits)
    edge = q * F.lit(width) + F.lit(low)
    next_edge = (q + 1) * F.lit(width) + F.lit(low)
    fixed = F.when(value < edge, q - 1).when(value >= next_edge, q + 1).otherwise(q)
    return F.least(F.greatest(fixed, F.lit(0)), F.lit((1 << bits) - 1)).cast("long")


# Masks that move bit i of a value below 2^32 to bit 2i, one step per pair.
_SPREAD_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)

# Digits of Spark's base-32 ``conv`` output, in value order.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def _spread_step(x: Column, shift: int, mask: int) -> Column:
    return x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))


def _characters(code: Column, precision: int) -> Column:
    """Base-32 digits of ``code`` through the geohash alphabet, ``precision`` long."""
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), precision, "0")
    return F.translate(digits, _CONV_DIGITS, GEOHASH_ALPHABET)


def with_geohash(df: DataFrame, lon: str, lat: str, out: str = "cell", precision: int = 8) -> DataFrame:
    """Add column ``out``: the geohash of ``precision`` characters of (``lon``, ``lat``).

    NULL coordinates give NULL.  Coordinates are expected in range; values
    outside are clamped to the border cells.
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    t_qlon, t_qlat, t_code = f"_{out}_qlon", f"_{out}_qlat", f"_{out}_code"
    staged = df.withColumns(
        {
            t_qlon: _scaled_index(F.col(lon), -180.0, 360.0, lon_bits),
            t_qlat: _scaled_index(F.col(lat), -90.0, 180.0, lat_bits),
        }
    ).withColumns(
        {
            t_qlon: _corrected_index(F.col(lon), F.col(t_qlon), -180.0, 360.0, lon_bits),
            t_qlat: _corrected_index(F.col(lat), F.col(t_qlat), -90.0, 180.0, lat_bits),
        }
    )
    for shift, mask in _SPREAD_STEPS:
        staged = staged.withColumns(
            {t_qlon: _spread_step(F.col(t_qlon), shift, mask), t_qlat: _spread_step(F.col(t_qlat), shift, mask)}
        )
    if lon_bits == lat_bits:
        code = F.shiftleft(F.col(t_qlon), 1).bitwiseOR(F.col(t_qlat))
    else:
        code = F.col(t_qlon).bitwiseOR(F.shiftleft(F.col(t_qlat), 1))
    staged = staged.withColumn(t_code, code)
    cell = F.when(F.col(lon).isNotNull() & F.col(lat).isNotNull(), _characters(F.col(t_code), precision))
    return staged.withColumn(out, cell).drop(t_qlon, t_qlat, t_code)


def cell_centre(cell: Column, precision: int = 8) -> Column:
    """The middle of a cell as a struct of ``lon`` and ``lat``; NULL if it is no geohash of this length."""
    bits = 5 * precision
    lon_bits, lat_bits = (bits + 1) // 2, bits // 2
    code = F.conv(F.translate(cell, GEOHASH_ALPHABET, _CONV_DIGITS), 32, 10).cast("long")

    def middle(first_bit: int, low: float, span: float, size: int) -> Column:
        # Every second bit of the code belongs to the same axis.
        index = F.lit(0).cast("long")
        for k in range(size):
            index += F.shiftright(code, first_bit + k).bitwiseAND(F.lit(1 << k))
        return (index + 0.5) * (span / (1 << size)) + low

    # The last bit is one of latitude if the number of bits is even.
    lon = middle(1 - bits % 2, -180.0, 360.0, lon_bits)
    lat = middle(bits % 2, -90.0, 180.0, lat_bits)
    return F.when(cell.rlike(f"^[{GEOHASH_ALPHABET}]{{{precision}}}\\z"), F.named_struct(F.lit("lon"), lon, F.lit("lat"), lat))
