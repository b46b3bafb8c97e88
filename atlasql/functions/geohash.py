"""Geohash cells as Spark column expressions.

A ``b``-bit cell splits longitude [-180, 180] into ``2^ceil(b/2)`` equal
columns and latitude [-90, 90] into ``2^floor(b/2)`` equal rows.  Lower edges
belong to a cell; longitude 180 and latitude 90 fall in the last column and
row.  The cell number interleaves the column and row bits, longitude first and
most significant first, which is the classic geohash bit order.  Its text
writes the number five bits per character in the geohash alphabet, padded on
the right with zero bits to a multiple of five.

Everything here is integer and floating point arithmetic on built-in
expressions (``floor``, shifts, bitwise and/or, ``conv``, ``translate``), so it
stays inside whole-stage code generation and costs a few nanoseconds per row.
A cell's identity is ``(bits, cell)``: texts are ambiguous across precisions
whose bit count is not a multiple of five.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atlasql.constants import GEOHASH_ALPHABET

MAX_BITS = 60


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lon_bits(bits: int) -> int:
    """Longitude bits of a ``bits``-bit cell: the larger half."""
    return (bits + 1) // 2


def lat_bits(bits: int) -> int:
    """Latitude bits of a ``bits``-bit cell: the smaller half."""
    return bits // 2


def axis_index(v, lo: float, hi: float, n: int) -> Column:
    """Index of the 1/2^n slice of [lo, hi] holding ``v``; null outside.

    The floating point quotient can only round up across a slice edge (slice
    edges are exact doubles), so one downward correction makes the result
    equal to plain bisection, also for values like -1e-20.
    """
    v = _col(v)
    inside = v.isNotNull() & ~F.isnan(v) & (v >= F.lit(lo)) & (v <= F.lit(hi))
    if n == 0:
        return F.when(inside, F.lit(0).cast("long"))
    size = 1 << n
    width = (hi - lo) / size
    raw = F.least(F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(size))), F.lit(size - 1)).cast("long")
    fixed = raw - (v < F.lit(lo) + raw.cast("double") * F.lit(width)).cast("long")
    return F.when(inside, fixed)


def _spread_byte(b: int) -> int:
    """Bit i of ``b`` moved to bit 2i."""
    return sum(((b >> i) & 1) << (2 * i) for i in range(8))


# The 256 spread bytes, built from their rule; looking a byte up replaces the
# shift-and-mask steps, each of which would copy its input expression twice.
_SPREAD_TABLE = [_spread_byte(b) for b in range(256)]


def spread_bits(x: Column, width: int = 32) -> Column:
    """Move bit i of a non-negative value below ``2^width`` to bit 2i, one
    byte at a time through a constant lookup table."""
    table = F.array(*(F.lit(v) for v in _SPREAD_TABLE))
    out = None
    for k in range(-(-width // 8)):
        part = F.element_at(table, F.shiftright(x, 8 * k).bitwiseAND(F.lit(255)).cast("int") + 1).cast("long")
        part = F.shiftleft(part, 16 * k) if k else part
        out = part if out is None else out.bitwiseOR(part)
    return out


def _compact_byte(b: int) -> int:
    """The even bits 0, 2, 4, 6 of ``b`` packed into four bits."""
    return sum(((b >> (2 * i)) & 1) << i for i in range(4))


# The 256 packed nibbles, built from their rule (the inverse of the spread table).
_COMPACT_TABLE = [_compact_byte(b) for b in range(256)]


def compact_bits(x: Column, width: int = 64) -> Column:
    """Inverse of :func:`spread_bits`: gather the even bits of a
    non-negative ``x`` below ``2^width``, one byte at a time."""
    table = F.array(*(F.lit(v) for v in _COMPACT_TABLE))
    out = None
    for k in range(-(-width // 8)):
        part = F.element_at(table, F.shiftright(x, 8 * k).bitwiseAND(F.lit(255)).cast("int") + 1).cast("long")
        part = F.shiftleft(part, 4 * k) if k else part
        out = part if out is None else out.bitwiseOR(part)
    return F.when(x.isNotNull(), out)


def _check_bits(bits: int) -> None:
    if not isinstance(bits, int) or not 1 <= bits <= MAX_BITS:
        raise ValueError(f"geohash precision must be 1 to {MAX_BITS} bits, got {bits!r}")


def interleave(ix: Column, iy: Column, bits: int) -> Column:
    """Cell number from a column index and a row index at ``bits`` bits."""
    nx, ny = lon_bits(bits), lat_bits(bits)
    if ny == 0:
        return F.when(ix.isNotNull(), spread_bits(ix, nx))
    if bits % 2 == 0:
        cell = F.shiftleft(spread_bits(ix, nx), 1).bitwiseOR(spread_bits(iy, ny))
    else:
        cell = spread_bits(ix, nx).bitwiseOR(F.shiftleft(spread_bits(iy, ny), 1))
    return F.when(ix.isNotNull() & iy.isNotNull(), cell)


def cell_from_lonlat(lon, lat, bits: int) -> Column:
    """The ``bits``-bit cell of a longitude and latitude; null when either is
    null, NaN or out of range."""
    _check_bits(bits)
    ix = axis_index(lon, -180.0, 180.0, lon_bits(bits))
    iy = axis_index(lat, -90.0, 90.0, lat_bits(bits))
    return interleave(ix, iy, bits)


def cell_of(geom, bits: int) -> Column:
    """The ``bits``-bit cell of a point column; null for a null point."""
    g = _col(geom)
    return cell_from_lonlat(g.getField("x"), g.getField("y"), bits)


def cell_column_index(cell, bits: int) -> Column:
    """Longitude index (the column) of a cell."""
    c = _col(cell)
    return compact_bits(F.shiftright(c, 1) if bits % 2 == 0 else c, bits + 1)


def cell_row_index(cell, bits: int) -> Column:
    """Latitude index (the row) of a cell."""
    c = _col(cell)
    return compact_bits(c if bits % 2 == 0 else F.shiftright(c, 1), bits + 1)


def geohash_text(cell, bits: int) -> Column:
    """Geohash text of a cell: ``ceil(bits/5)`` characters, zero-padded bits."""
    _check_bits(bits)
    c = _col(cell)
    chars = -(-bits // 5)
    padded = F.shiftleft(c, 5 * chars - bits)
    base32 = F.upper(F.conv(padded.cast("string"), 10, 32))
    # conv writes base 32 with the digits 0-9 and A-V; map them onto the geohash alphabet.
    return F.translate(F.lpad(base32, chars, "0"), "0123456789ABCDEFGHIJKLMNOPQRSTUV", GEOHASH_ALPHABET)


def cell_center_lon(cell, bits: int) -> Column:
    """Longitude of a cell's centre."""
    n = lon_bits(bits)
    return F.lit(-180.0) + (cell_column_index(cell, bits).cast("double") + F.lit(0.5)) * F.lit(360.0 / (1 << n))


def cell_center_lat(cell, bits: int) -> Column:
    """Latitude of a cell's centre."""
    n = lat_bits(bits)
    return F.lit(-90.0) + (cell_row_index(cell, bits).cast("double") + F.lit(0.5)) * F.lit(180.0 / (1 << n))


def parent_cell(cell, levels: int = 1) -> Column:
    """The cell ``levels`` bits coarser that holds ``cell``."""
    return F.shiftright(_col(cell), levels)


def geohash_text_any(cell: str, bits: str) -> Column:
    """Geohash text of the cell in column ``cell`` whose bit count is in
    column ``bits`` (for tables that mix precisions); same text as
    :func:`geohash_text`."""
    chars = f"CAST(ceil({bits} / 5) AS INT)"
    padded = f"shiftleft({cell}, {chars} * 5 - {bits})"
    base32 = f"upper(conv(CAST({padded} AS STRING), 10, 32))"
    return F.expr(
        f"translate(lpad({base32}, {chars}, '0'), '0123456789ABCDEFGHIJKLMNOPQRSTUV', '{GEOHASH_ALPHABET}')"
    )
