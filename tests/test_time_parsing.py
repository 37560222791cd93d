"""The report-time parser against a plain Python reading of the two accepted forms."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from panelcast.functions.time import parse_report_time

US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$", re.I)
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")


def expected(text):
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    m = US.match(s)
    try:
        if m:
            mo, d, y, h, mi, se, ap = m.groups()
            h = int(h)
            if not 1 <= h <= 12:
                return None
            h = h % 12 + (12 if ap.upper() == "PM" else 0)
            return dt.datetime(int(y), int(mo), int(d), h, int(mi), int(se))
        m = ISO.match(s)
        if m:
            return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None
    return None


def samples(n=3000, seed=1):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y, mo, d = rng.randint(1995, 2030), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, se = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        kind = rng.random()
        if kind < 0.45:
            t = f"{mo}/{d}/{y} {rng.choice([h % 13, h])}:{mi:02d}:{se:02d} {rng.choice(['AM', 'PM', 'am'])}"
        elif kind < 0.55:
            t = f"{mo:02d}/{d:02d}/{y} {h:02d}:{mi:02d}:{se:02d} PM"
        elif kind < 0.85:
            t = f"{y}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}"
        else:
            # Made-up junk text.
            t = rng.choice(["", "N/A", "unknown", "00/00/0000 00:00:00", "2016-1-5 10:00:00", "2016-01-05T10:00:00",
                            "12/31/2019", "1/1/2016 1:00:00", "2016-02-29 12:00:00", "2/29/2015 1:00:00 AM"])
        pad = rng.choice(["", " ", "  ", "\t"])
        out.append(pad + t + rng.choice(["", " ", "\n"]))
    out.append(None)
    return out


def test_parser_matches_python_reading(spark):
    texts = samples()
    df = spark.createDataFrame([(t,) for t in texts], "s string").select("s", parse_report_time("s").alias("t"))
    bad = [(r["s"], r["t"], expected(r["s"])) for r in df.collect() if r["t"] != expected(r["s"])]
    assert not bad, bad[:10]
    assert df.where(F.col("t").isNotNull()).count() > 1000
