"""Fragments of plain SQL (DuckDB dialect) that restate what the jobs compute.

The named jobs ship a plain SQL text beside their code; the test suite
runs that text in DuckDB over the same Parquet tables and compares the rows
with the Spark result.  These builders keep the geohash and day arithmetic of
those texts in one place.
"""

from __future__ import annotations

from atlasql.constants import GEOHASH_ALPHABET

BOX_PERIOD_WHERE = (
    "geom IS NOT NULL AND geom.x >= -80 AND geom.x <= -79 AND geom.y >= 35 AND geom.y <= 36 "
    "AND dtg > TIMESTAMPTZ '2018-01-20 00:00:00+00' AND dtg < TIMESTAMPTZ '2019-01-31 12:00:00+00'"
)
BOX_WHERE = "geom IS NOT NULL AND geom.x >= -80 AND geom.x <= -79 AND geom.y >= 35 AND geom.y <= 36"
PERIOD_WHERE = "dtg > TIMESTAMPTZ '2018-01-20 00:00:00+00' AND dtg < TIMESTAMPTZ '2019-01-31 12:00:00+00'"


def utc_day(ts: str) -> str:
    return f"strftime(make_timestamp(epoch_us({ts})), '%Y%m%d')"


def utc_month(ts: str) -> str:
    return f"strftime(make_timestamp(epoch_us({ts})), '%Y%m')"


def axis_index(v: str, lo: float, hi: float, n: int) -> str:
    size = 1 << n
    width = (hi - lo) / size
    raw = f"least(CAST(floor(({v} - ({lo})) / {hi - lo} * {float(size)}) AS BIGINT), {size - 1})"
    return (
        f"(CASE WHEN {v} >= {lo} AND {v} <= {hi} AND NOT isnan({v}) THEN "
        f"{raw} - CASE WHEN {v} < {lo} + {raw} * {width} THEN 1 ELSE 0 END END)"
    )


def cell(geom: str, bits: int) -> str:
    nx, ny = (bits + 1) // 2, bits // 2
    ix = axis_index(f"{geom}.x", -180.0, 180.0, nx)
    iy = axis_index(f"{geom}.y", -90.0, 90.0, ny)
    off_x, off_y = (1, 0) if bits % 2 == 0 else (0, 1)
    x_part = f"list_sum([(({ix} >> i) & 1) << (2 * i + {off_x}) for i in range({nx})])"
    if ny == 0:
        return f"(CASE WHEN {ix} IS NOT NULL THEN CAST({x_part} AS BIGINT) END)"
    y_part = f"list_sum([(({iy} >> i) & 1) << (2 * i + {off_y}) for i in range({ny})])"
    return f"(CASE WHEN {ix} IS NOT NULL AND {iy} IS NOT NULL THEN CAST({x_part} + {y_part} AS BIGINT) END)"


def geohash(cell_expr: str, bits: int) -> str:
    chars = -(-bits // 5)
    pad = 5 * chars - bits
    return (
        f"CASE WHEN ({cell_expr}) IS NOT NULL THEN "
        f"array_to_string([substr('{GEOHASH_ALPHABET}', CAST(((({cell_expr}) << {pad}) >> (5 * ({chars - 1} - i))) & 31 AS INTEGER) + 1, 1) "
        f"for i in range({chars})], '') END"
    )


# Polygon text and strict containment, restated with DuckDB list functions.
_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def polygon_ok(text: str) -> str:
    """Whether polygon text is well formed (rings still to be checked)."""
    skeleton = f"regexp_replace(regexp_replace(upper({text}), '{_NUM}\\s+{_NUM}', 'P', 'g'), '\\s+', '', 'g')"
    return (
        f"(regexp_full_match({skeleton}, '^POLYGON\\(\\(P[P,]*\\)(,\\(P[P,]*\\))*\\)$') "
        f"AND NOT contains({skeleton}, 'PP') AND NOT contains({skeleton}, ',,') AND NOT contains({skeleton}, ',)'))"
    )


def polygon_empty(text: str) -> str:
    return f"regexp_full_match({text}, '(?i)^\\s*POLYGON\\s+EMPTY\\s*$')"


def polygon_rings(text: str) -> str:
    """Rings of polygon text as a list of lists of {{x, y}} (not yet checked)."""
    return (
        f"list_transform(regexp_extract_all({text}, '\\(([^()]*)\\)', 1), "
        "lambda r: list_transform(string_split_regex(trim(r), '\\s*,\\s*'), "
        "lambda p: {'x': TRY_CAST(string_split_regex(trim(p), '\\s+')[1] AS DOUBLE), "
        "'y': TRY_CAST(string_split_regex(trim(p), '\\s+')[2] AS DOUBLE)}))"
    )


def rings_ok(rings: str) -> str:
    return (
        f"list_bool_and(list_transform({rings}, lambda r: len(r) >= 4 AND r[1].x = r[len(r)].x AND r[1].y = r[len(r)].y "
        "AND list_bool_and(list_transform(r, lambda p: isfinite(p.x) AND isfinite(p.y)))))"
    )


def decoded_rings(text: str) -> str:
    """Rings of valid polygon text, [] for POLYGON EMPTY, null otherwise."""
    rings = polygon_rings(text)
    return (
        f"(CASE WHEN {polygon_empty(text)} THEN []::STRUCT(x DOUBLE, y DOUBLE)[][] "
        f"WHEN {polygon_ok(text)} AND {rings_ok(rings)} THEN {rings} END)"
    )


def contains(rings: str, px: str, py: str) -> str:
    """Strict even-odd containment of (px, py) in rings; null when either is null."""
    cross = "((e.b.x - e.a.x) * ({py} - e.a.y) - (e.b.y - e.a.y) * ({px} - e.a.x))".format(px=px, py=py)
    edges = f"flatten(list_transform({rings}, lambda r: list_transform(range(1, len(r)), lambda i: {{'a': r[i], 'b': r[i + 1]}})))"
    on = (
        f"list_bool_or(list_transform({edges}, lambda e: {cross} = 0 AND {px} >= least(e.a.x, e.b.x) AND {px} <= greatest(e.a.x, e.b.x) "
        f"AND {py} >= least(e.a.y, e.b.y) AND {py} <= greatest(e.a.y, e.b.y)))"
    )
    odd = (
        f"list_sum(list_transform({edges}, lambda e: CASE WHEN (e.a.y > {py}) != (e.b.y > {py}) "
        f"AND ({cross} > 0) = (e.b.y > e.a.y) THEN 1 ELSE 0 END)) % 2 = 1"
    )
    return (
        f"(CASE WHEN {rings} IS NULL OR {px} IS NULL OR {py} IS NULL THEN NULL "
        f"WHEN len({rings}) = 0 THEN false ELSE NOT coalesce({on}, false) AND coalesce({odd}, false) END)"
    )


def decimal(text: str) -> str:
    """Trimmed decimal text as a finite double, else null."""
    t = f"trim({text})"
    v = f"CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def plain_number(v: str) -> str:
    """Shortest plain decimal text of a double (no exponent, no trailing
    zeros, zero as 0), from DuckDB's shortest round-trip text."""
    expand = (
        "list_transform([split_part(ltrim(s, '-'), 'e', 1)], lambda m: "
        "list_transform([replace(m, '.', '')], lambda d: "
        "list_transform([len(split_part(m, '.', 1)) + CAST(split_part(s, 'e', 2) AS INTEGER)], lambda k: "
        "CASE WHEN k <= 0 THEN '0.' || repeat('0', -k) || d "
        "WHEN k >= len(d) THEN d || repeat('0', k - len(d)) "
        "ELSE substr(d, 1, k) || '.' || substr(d, k + 1) END)[1])[1])[1]"
    )
    body = f"CASE WHEN contains(s, 'e') THEN {expand} ELSE ltrim(s, '-') END"
    trimmed = "CASE WHEN contains(b, '.') THEN regexp_replace(b, '\\.?0+$', '') ELSE b END"
    signed = f"list_transform([{trimmed}], lambda t: CASE WHEN starts_with(s, '-') AND t != '0' THEN '-' || t ELSE t END)[1]"
    return f"(CASE WHEN {v} IS NOT NULL THEN list_transform([CAST({v} AS VARCHAR)], lambda s: list_transform([{body}], lambda b: {signed})[1])[1] END)"


def point_text(p: str) -> str:
    return f"(CASE WHEN {p} IS NOT NULL THEN 'POINT (' || {plain_number(p + '.x')} || ' ' || {plain_number(p + '.y')} || ')' END)"


def polygon_text(rings: str) -> str:
    coords = f"lambda q: {plain_number('q.x')} || ' ' || {plain_number('q.y')}"
    ring = f"lambda r: '(' || array_to_string(list_transform(r, {coords}), ', ') || ')'"
    return (
        f"(CASE WHEN {rings} IS NULL THEN NULL WHEN len({rings}) = 0 THEN 'POLYGON EMPTY' "
        f"ELSE 'POLYGON (' || array_to_string(list_transform({rings}, {ring}), ', ') || ')' END)"
    )
