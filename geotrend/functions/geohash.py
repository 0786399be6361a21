"""Geohash cells as a native Spark expression.

A geohash of precision p interleaves ceil(5p/2) longitude bits with
floor(5p/2) latitude bits, longitude first, and writes every 5 bits as one
base-32 character. Quantization and the bit interleave (one shift and mask
per bit) are native expressions, so they stay inside whole-stage
code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lowercase letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _quantize(value: Column, low: float, span: float, bits: int) -> Column:
    top = (1 << bits) - 1
    idx = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(1 << bits)))
    return F.least(F.greatest(idx, F.lit(0)), F.lit(top)).cast("long")


def wrap_longitude(lng: Column) -> Column:
    """Longitude moved into [-180, 180) by a multiple of 360."""
    return lng - F.lit(360.0) * F.floor((lng + F.lit(180.0)) / F.lit(360.0))


def _spread_bits(v: Column, bits: int) -> Column:
    """Move bit i of ``v`` to bit 2i, one term per bit so the expression stays linear."""
    out = None
    for i in range(bits):
        term = F.shiftleft(F.shiftright(v, i).bitwiseAND(F.lit(1)), 2 * i)
        out = term if out is None else out.bitwiseOR(term)
    return out


def _bit_split(precision: int) -> tuple[int, int]:
    n_bits = 5 * precision
    return (n_bits + 1) // 2, n_bits // 2


def _is_valid(lat: Column, lng: Column) -> Column:
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lng)
        & (lat >= F.lit(-90.0))
        & (lat < F.lit(90.0))
        & (F.abs(lng) < F.lit(float("inf")))
    )


def _quantized(lat: Column, lng: Column, precision: int) -> tuple[Column, Column]:
    lng_bits, lat_bits = _bit_split(precision)
    x = _quantize(wrap_longitude(lng), -180.0, 360.0, lng_bits)
    y = _quantize(lat, -90.0, 180.0, lat_bits)
    return x, y


def _interleaved(x: Column, y: Column, precision: int) -> Column:
    # Longitude takes the first (top) bit; with an odd bit count that is an even position.
    lng_bits, lat_bits = _bit_split(precision)
    sx, sy = _spread_bits(x, lng_bits), _spread_bits(y, lat_bits)
    if (5 * precision) % 2:
        return sx.bitwiseOR(F.shiftleft(sy, 1))
    return F.shiftleft(sx, 1).bitwiseOR(sy)


def _characters(code: Column, precision: int) -> Column:
    chars = [
        F.substring(
            F.lit(GEOHASH_ALPHABET),
            F.shiftright(code, 5 * (precision - 1 - c)).bitwiseAND(F.lit(31)).cast("int") + F.lit(1),
            F.lit(1),
        )
        for c in range(precision)
    ]
    return F.concat(*chars)


def _check_precision(precision: int) -> None:
    if not 1 <= precision <= 12:
        raise ValueError("precision must lie in 1..12")


def geohash(lat: Column | str, lng: Column | str, precision: int = 5) -> Column:
    """Base-32 geohash of (lat, lng); null unless lat is in [-90, 90) and lng is finite."""
    _check_precision(precision)
    lat = F.col(lat) if isinstance(lat, str) else lat
    lng = F.col(lng) if isinstance(lng, str) else lng
    x, y = _quantized(lat, lng, precision)
    return F.when(_is_valid(lat, lng), _characters(_interleaved(x, y, precision), precision))


def with_geohash(
    df: DataFrame, lat: str, lng: str, out: str = "geo", precision: int = 5, checked: bool = False
) -> DataFrame:
    """``df`` plus column ``out``, computed in staged projections.

    The quantized coordinates are referenced many times by the bit
    interleave; computing them in their own projection lets Catalyst keep
    them as columns instead of repeating the arithmetic for every bit.

    With ``checked`` the caller has already kept only valid coordinates, and
    the column is built non-nullable. Otherwise a join on it makes Catalyst
    infer a not-null filter and push it through the staged projections,
    inlining the whole computation once per bit.
    """
    _check_precision(precision)
    x, y = _quantized(F.col(lat), F.col(lng), precision)
    tmp_x, tmp_y, tmp_code = f"__{out}_x", f"__{out}_y", f"__{out}_code"
    if checked:
        staged = df.withColumns({tmp_x: F.coalesce(x, F.lit(0).cast("long")), tmp_y: F.coalesce(y, F.lit(0).cast("long"))})
    else:
        staged = df.withColumns({tmp_x: F.when(_is_valid(F.col(lat), F.col(lng)), x), tmp_y: y})
    staged = staged.withColumn(tmp_code, _interleaved(F.col(tmp_x), F.col(tmp_y), precision))
    chars = _characters(F.col(tmp_code), precision)
    geo = chars if checked else F.when(F.col(tmp_x).isNotNull(), chars)
    return staged.withColumn(out, geo).drop(tmp_x, tmp_y, tmp_code)


def is_geohash_cell(text: Column, precision: int) -> Column:
    """True when ``text`` is exactly ``precision`` characters of the geohash alphabet."""
    return F.coalesce(text.rlike(f"^[{GEOHASH_ALPHABET}]{{{precision}}}\\z"), F.lit(False))
