"""Slow, obvious re-implementations used as references by the tests."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta, timezone

POLY = re.compile(r"(?i)^\s*POLYGON\s*\(.*\)\s*$")
NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_polygon(text):
    """Rings of polygon text, [] for POLYGON EMPTY, None when invalid."""
    if text is None:
        return None
    if re.fullmatch(r"(?i)\s*POLYGON\s+EMPTY\s*", text):
        return []
    m = re.fullmatch(r"(?i)\s*POLYGON\s*\((.*)\)\s*", text)
    if not m:
        return None
    body = m.group(1).strip()
    rings = []
    pos = 0
    while True:
        rm = re.match(r"\s*\(([^()]*)\)\s*", body[pos:])
        if not rm:
            return None
        pts = []
        for pair in rm.group(1).split(","):
            parts = pair.split()
            if len(parts) != 2 or not all(re.fullmatch(NUM, p) for p in parts):
                return None
            x, y = float(parts[0]), float(parts[1])
            if not (math.isfinite(x) and math.isfinite(y)):
                return None
            pts.append((x, y))
        if len(pts) < 4 or pts[0] != pts[-1]:
            return None
        rings.append(pts)
        pos += rm.end()
        if pos == len(body):
            return rings
        if body[pos] != ",":
            return None
        pos += 1


def contains(rings, x, y):
    if rings is None or x is None or y is None:
        return None
    odd = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            c = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            if c == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return False
            if (ay > y) != (by > y) and (c > 0) == (by > ay):
                odd = not odd
    return odd


def parse_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(NUM, t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


FIELDS = 20


def classify_line(line):
    """(status, fields-or-None) of one export line under the ingest rules."""
    if re.fullmatch(r"[ \r\t]*", line):
        return "skipped", None
    parts = line.split("\t")
    if parts[0].strip(" \r") == "fid":
        return "skipped", None
    if len(parts) != FIELDS:
        return "rejected", None
    f = [p.strip(" \r") or None for p in parts]
    fid, dtg, lat, lon, added = f[0], f[2], f[16], f[17], f[19]
    if fid is None or not re.fullmatch(r"[0-9]+", fid) or int(fid) <= 0 or int(fid) >= 2**63:
        return "rejected", None
    if added is None or not re.fullmatch(r"[0-9]{14}", added):
        return "rejected", None
    try:
        added_t = datetime.strptime(added, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return "rejected", None
    dtg_t = None
    if dtg is not None:
        m = re.fullmatch(r"([0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ?([+-])([0-9]{2})([0-9]{2})", dtg)
        if not m:
            return "rejected", None
        try:
            local = datetime.strptime(m.group(1), "%Y/%m/%d %H:%M:%S")
        except ValueError:
            return "rejected", None
        if int(m.group(3)) > 18 or int(m.group(4)) > 59:
            return "rejected", None
        off = timedelta(hours=int(m.group(3)), minutes=int(m.group(4)))
        dtg_t = (local - off if m.group(2) == "+" else local + off).replace(tzinfo=timezone.utc)
    if (lat is None) != (lon is None):
        return "rejected", None
    if lat is not None:
        la, lo = parse_number(lat), parse_number(lon)
        if la is None or lo is None or not (-90 <= la <= 90 and -180 <= lo <= 180):
            return "rejected", None
    for i, bound in ((9, 2**31), (11, 2**31), (12, 2**31), (13, 2**31), (15, 2**63)):
        if f[i] is not None and (not re.fullmatch(r"[+-]?[0-9]+", f[i]) or not -bound <= int(f[i]) < bound):
            return "rejected", None
    for i in (10, 14):
        if f[i] is not None and parse_number(f[i]) is None:
            return "rejected", None
    return "valid", {"fid": int(fid), "dtg": dtg_t, "ingested_at": added_t, "fields": f}
