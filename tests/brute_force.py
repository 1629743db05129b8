"""Plain-Python statement of the landed-file rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import re

from delayscope.schema import FLAT_FIELDS, RECORD_GROUPS

INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
_DIGITS = re.compile(r"^[+-]?[0-9]+$")


class Bad(Exception):
    pass


def _loads(text):
    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=no_constants)


def _one_value(text):
    try:
        return True, _loads(text)
    except ValueError:
        return False, None


def _is_empty(v):
    if v is None or v == {} or v == [] or v == "" or v is False:
        return True
    return isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0


def _get(rec, keys):
    cur = rec
    for k in keys:
        if not isinstance(cur, dict) or k not in cur:
            return None
        cur = cur[k]
    return cur


def records_of(content: bytes, layout: str = "auto"):
    """The file's records, or raise Bad when the whole file fails."""
    if content.startswith(b"\xef\xbb\xbf"):
        raise Bad("bom")
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        raise Bad("utf8")
    ok, doc = (False, None) if layout == "lines" else _one_value(text)
    if ok:
        if isinstance(doc, list):
            recs = doc
        elif isinstance(doc, dict):
            recs = [doc]
        else:
            raise Bad("scalar")
    else:
        recs = []
        for line in re.split(r"\r\n|\r|\n", text):
            if line.strip() == "" or all(c.isspace() or "\x1c" <= c <= "\x1f" for c in line):
                continue
            ok, v = _one_value(line)
            if not ok:
                raise Bad("line")
            recs.append(v)
    for r in recs:
        if not isinstance(r, dict):
            raise Bad("not object")
        for keys in RECORD_GROUPS:
            g = _get(r, keys)
            if not isinstance(g, dict) and not _is_empty(g):
                raise Bad("group")
    return recs


def coerce_int(v, kind):
    lo, hi = INT_RANGE[kind]
    if isinstance(v, bool):
        out = int(v)
    elif isinstance(v, int):
        out = v
    elif isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        out = int(v)
    elif isinstance(v, str):
        s = v.strip()
        if not _DIGITS.match(s):
            return None
        out = int(s)
    else:
        return None
    return out if lo <= out <= hi else None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def flatten(rec) -> tuple:
    out = []
    for name, keys, kind in FLAT_FIELDS:
        v = _get(rec, keys)
        out.append(text_of(v) if kind == "string" else coerce_int(v, kind))
    return tuple(out)


def outcome(content: bytes, layout: str = "auto"):
    """(status_code, outcome, records, rows_loaded) for one file."""
    try:
        recs = records_of(content, layout)
    except Bad:
        return 500, "failed", 0, 0
    if not recs:
        return 200, "empty", 0, 0
    rows = [flatten(r) for r in recs]
    with_period = sum(1 for r in rows if r[3] is not None and r[4] is not None)
    if with_period == 0:
        return 400, "no_valid_period", len(recs), 0
    return 200, "loaded", len(recs), with_period
