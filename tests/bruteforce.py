"""Plain-Python reference implementations used to check the Spark jobs.

Each function works row by row on small collected inputs, written straight from
the rules the jobs document, so a test compares two independent implementations.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

MISSING = object()

_INT_TEXT = re.compile(r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*$")
_DEC_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_TS_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$")
_TIME_TEXT = re.compile(r"^([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?$")

INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def parse_json(text):
    """JSON text to Python values (numbers exact), or MISSING when it does not parse."""
    if text is None:
        return MISSING
    try:
        return json.loads(text, parse_float=Decimal, parse_int=int)
    except (ValueError, RecursionError):
        return MISSING


def _trim(s: str) -> str:
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)


def type_value(v, t: str):
    """One JSON value typed by the documented rules; None for NULL or a bad value."""
    if v is MISSING or v is None:
        return None
    if t in ("int", "bigint"):
        lo, hi = INT_RANGES[t]
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            n = v
        elif isinstance(v, Decimal):
            if not v.is_finite():
                return None
            n = int(v)  # truncates toward zero
        elif isinstance(v, str) and _INT_TEXT.match(v):
            n = int(_trim(v))
        else:
            return None
        if t == "int":
            # An int column takes the bigint value when it fits an int.
            lo64, hi64 = INT_RANGES["bigint"]
            if not lo64 <= n <= hi64:
                return None
        return n if lo <= n <= hi else None
    if t.startswith("decimal"):
        p, s = map(int, re.findall(r"\d+", t))
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, Decimal)):
            d = Decimal(v)
        elif isinstance(v, str) and _DEC_TEXT.match(v):
            try:
                d = Decimal(v)
            except InvalidOperation:
                return None
        else:
            return None
        q = d.quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
        return q if abs(q) < Decimal(10) ** (p - s) else None
    if t == "string":
        if isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"), default=str)
    if t == "timestamp":
        if not isinstance(v, str) or not _TS_TEXT.match(v):
            return None
        base, _, frac = v.partition(".")
        try:
            ts = datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        if frac:
            ts = ts.replace(microsecond=int((frac + "000000")[:6]))
        return ts
    if t == "time":
        if not isinstance(v, str):
            return None
        m = _TIME_TEXT.match(v)
        if not m:
            return None
        h, mi, se = int(m.group(1)), int(m.group(2)), int(m.group(3))
        if h >= 24 or mi >= 60 or se >= 60:
            return None
        return h * 3600000 + mi * 60000 + se * 1000
    raise ValueError(t)


def decode_record(value: bytes | None, envelope: bool, database: str, table: str,
                  schema: list[tuple[str, str]], old_nulls: str = "unchanged"):
    """Changelog images of one record: list of (op, row_index, {column: value}, envelope dict)."""
    if value is None:
        return []
    top = parse_json(value.decode("utf-8", errors="replace"))
    if not isinstance(top, dict):
        return []
    env = None
    if envelope:
        env = top
        msg_text = top.get("message")
        if not isinstance(msg_text, str):
            return []
        msg = parse_json(msg_text)
    else:
        msg = top
    if not isinstance(msg, dict):
        return []
    if msg.get("database") != database or msg.get("table") != table:
        return []
    typ = msg.get("type")
    if typ not in ("INSERT", "UPDATE", "DELETE"):
        return []
    data = msg.get("data")
    if not isinstance(data, list):
        return []
    old = msg.get("old")
    out = []
    for i, el in enumerate(data):
        if not isinstance(el, dict):
            break
        after = {c: type_value(el.get(c, MISSING), t) for c, t in schema}
        if typ == "INSERT":
            out.append(("+I", i, after, env))
        elif typ == "DELETE":
            out.append(("-D", i, after, env))
        else:
            if not isinstance(old, list) or i >= len(old) or not isinstance(old[i], dict):
                break
            o = old[i]
            before = {}
            for c, t in schema:
                typed_old = type_value(o.get(c, MISSING), t)
                if old_nulls == "unchanged":
                    before[c] = typed_old if o.get(c) is not None else after[c]
                else:
                    before[c] = typed_old if c in o else after[c]
            out.append(("-U", i, before, env))
            out.append(("+U", i, after, env))
    return out


def once_per_offset(records):
    seen = {}
    for r in records:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def decode_topic(records, topic, envelope, database, table, schema, old_nulls="unchanged"):
    """Changelog rows (dicts with _op and positions) of one table, records once per offset."""
    rows = []
    for r in once_per_offset(records):
        if r["topic"] != topic:
            continue
        for op, i, vals, env in decode_record(r["value"], envelope, database, table, schema, old_nulls):
            row = dict(vals)
            row.update(_op=op, kafka_partition=r["partition"], kafka_offset=r["offset"], row_index=i)
            if env is not None:
                row["_env"] = env
            rows.append(row)
    return rows


def change_key(row):
    p = row["kafka_partition"]
    return (-1 if p is None else p, row["kafka_offset"], row["row_index"], 0 if row["_op"] == "-U" else 1)


def fold_latest(rows, keys):
    """Current table: per key, the last row in change order decides."""
    last = {}
    for row in sorted(rows, key=change_key):
        k = tuple(row[c] for c in keys)
        if any(x is None for x in k):
            continue
        last[k] = row
    return [r for r in last.values() if r["_op"] in ("+I", "+U")]


def sign(op):
    return 1 if op in ("+I", "+U") else -1


def split_tokens(line):
    if line is None:
        return []
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if line == "":
        return [""]
    return parts


def running_counts(lines):
    """(line_id, token_index, word, running_count) over lines in line_id order."""
    counts = {}
    out = []
    for line_id, value in sorted(lines):
        for i, w in enumerate(split_tokens(value)):
            counts[w] = counts.get(w, 0) + 1
            out.append((line_id, i, w, counts[w]))
    return out


def previous_rows(rows, keys, order_key):
    """Map id(row) -> previous row of the same key in order."""
    by_key = {}
    for r in sorted(rows, key=order_key):
        by_key.setdefault(tuple(r[k] for k in keys), []).append(r)
    prev = {}
    for seq in by_key.values():
        for a, b in zip([None] + seq[:-1], seq):
            prev[id(b)] = a
    return prev


def percentile_rank_value(values, q):
    s = sorted(values)
    return s[max(1, math.ceil(q * len(s))) - 1]
