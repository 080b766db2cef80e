"""A plain-Python model of the feed rules, used as a brute-force check.

It reads rows into Python and decides everything record by record, which is
only workable on small samples; the library does the same work as Spark jobs.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

from railfeed import schemas as S
from railfeed.functions.shapes import BOOLEAN, DOUBLE, INT, JSON_NUMBER_TEXT, STRING, Arr, Struct

_NUM = re.compile(JSON_NUMBER_TEXT)
_WS = " \t\n\r"


def _reject(name):
    raise ValueError(name)


def loads(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal, parse_constant=_reject)


def one_value(body):
    """(True, value) when body is exactly one JSON value, else (False, None)."""
    try:
        return True, loads(body)
    except (ValueError, TypeError):
        return False, None


def values(body):
    """Top-level JSON values of a body, or None when malformed."""
    dec = json.JSONDecoder(parse_float=Decimal, parse_int=Decimal, parse_constant=_reject)
    out, i, n = [], 0, len(body)
    while True:
        while i < n and body[i] in _WS:
            i += 1
        if i >= n:
            return out
        try:
            v, j = dec.raw_decode(body, i)
        except ValueError:
            return None
        out.append((body[i:j], v))
        i = j


def _as_decimal(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, Decimal):
        return v
    if isinstance(v, str) and _NUM.match(v):
        return Decimal(v)
    return None


def fits(v, t) -> bool:
    if isinstance(t, Struct):
        if not isinstance(v, dict):
            return False
        for f in t.fields:
            present = v.get(f.json_key) is not None
            if f.required and not present:
                return False
            if present and not fits(v[f.json_key], f.type):
                return False
        return True
    if isinstance(t, Arr):
        return isinstance(v, list) and all(x is not None and fits(x, t.elem) for x in v)
    if t == STRING:
        return isinstance(v, str)
    if t == BOOLEAN:
        return isinstance(v, bool)
    if t == INT:
        d = _as_decimal(v)
        return d is not None and d == d.to_integral_value() and -(2**31) <= d <= 2**31 - 1
    if t == DOUBLE:
        return _as_decimal(v) is not None
    raise ValueError(t)


def kind(v):
    if fits(v, S.DISRUPTION_V3):
        return S.KIND_DISRUPTION
    if fits(v, S.CALAMITY):
        return S.KIND_CALAMITY
    return None


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    return "number"


def elements_one_message(rows):
    """(response_id, pos, element) of every array body that is one JSON value."""
    out = []
    for r in rows:
        ok, v = one_value(r["body"])
        if ok and isinstance(v, list):
            out.extend((r["response_id"], i, e) for i, e in enumerate(v))
    return out


def station_rows(record):
    for si, ps in enumerate(record["publicationSections"]):
        sec = ps["section"]
        for ti, st in enumerate(sec["stations"]):
            yield si, ti, {
                "station_code": st.get("stationCode"),
                "start_time": record["start"],
                "end_time": record.get("end"),
                "disruption_id": record["id"],
                "station_uic_code": st["uicCode"],
                "country_code": st["countryCode"],
                "direction": sec["direction"],
            }


def station_table(rows, order=("response_id",)):
    """The station table from poll rows (bodies split into values), rows taken in ``order``."""
    seen, table = set(), {}
    for r in sorted(rows, key=lambda r: tuple(r[c] for c in order)):
        vals = values(r["body"]) or []
        for _, v in vals:
            if not isinstance(v, list):
                continue
            for e in v:
                k = kind(e)
                if k is None or e["id"] in seen:
                    continue
                seen.add(e["id"])
                if k != S.KIND_DISRUPTION:
                    continue
                for _, _, row in station_rows(e):
                    key = tuple(row[c] for c in S.STATION_KEY)
                    table.setdefault(key, row)
    return list(table.values())


def typed(v, t):
    """Canonical typed value of a fitting JSON value (unknown keys dropped)."""
    if v is None:
        return None
    if isinstance(t, Struct):
        return tuple((f.name, typed(v.get(f.json_key), f.type)) for f in t.fields)
    if isinstance(t, Arr):
        return tuple(typed(x, t.elem) for x in v)
    if t == INT:
        return int(_as_decimal(v))
    if t == DOUBLE:
        return float(_as_decimal(v))
    return v


def decoded_one_message(rows):
    """(response_id, pos, kind, id, content) of decoded elements, bodies as one message."""
    out = []
    for rid, pos, e in elements_one_message(rows):
        k = kind(e)
        if k is None:
            continue
        spec = S.DISRUPTION_V3 if k == S.KIND_DISRUPTION else S.CALAMITY
        out.append((rid, pos, k, e["id"], (k, typed(e, spec)), e))
    return out


def versions(decoded):
    by_id = {}
    for rid, pos, k, i, content, _ in sorted(decoded, key=lambda r: (r[0], r[1])):
        by_id.setdefault(i, []).append((rid, k, content))
    out = {}
    for i, seq in by_id.items():
        runs = []
        for rid, k, content in seq:
            if runs and runs[-1]["content"] == content:
                runs[-1]["last"] = rid
                runs[-1]["n"] += 1
            else:
                runs.append({"content": content, "kind": k, "first": rid, "last": rid, "n": 1})
        for no, r in enumerate(runs, 1):
            out[(i, no)] = (r["kind"], r["first"], r["last"], r["n"])
    return out
