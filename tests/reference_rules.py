"""Plain-Python statements of the cleaning rules, used to check the Spark expressions."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

TIME = re.compile(r"\d{1,2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}:?\d{2})?")
WS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


def missing(v):
    return v is None or (isinstance(v, float) and v != v)


def strip_ws(s):
    return s.strip(WS)


def by_column(spark, expression, values):
    """What a column expression makes of each value, as a function; test_text.py holds the hand-worked cases."""
    distinct = {None if missing(v) else v for v in values}
    rows = spark.createDataFrame([(v,) for v in distinct], "v string").select("v", expression("v")).collect()
    made = {r[0]: r[1] for r in rows}
    return lambda v: made[None if missing(v) else v]


def state(v):
    if missing(v):
        return None
    s = strip_ws(v).upper()
    return s or None


def parse_date(v):
    if missing(v):
        return None
    t = strip_ws(v)
    day, sep, rest = t, "", ""
    for i, ch in enumerate(t):
        if ch in " T":
            day, sep, rest = t[:i], ch, t[i + 1:]
            break
    if sep and not TIME.fullmatch(rest):
        return None
    for pattern, order in ((r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"),
                           (r"(\d{1,2})-(\d{1,2})-(\d{4})", "dmy")):
        m = re.fullmatch(pattern, day, flags=re.ASCII)
        if m:
            parts = dict(zip(order, map(int, m.groups())))
            try:
                return dt.date(parts["y"], parts["m"], parts["d"])
            except ValueError:
                return None
    return None


def fits_decimal(v, precision, scale=2):
    q = Decimal(repr(float(v))).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return abs(q) < Decimal(10) ** (precision - scale)
