"""Parsers of landed data against plain-Python versions of the same rules,
on the landed tables of the sample folders."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pandas as pd
import pytest

from fxflows.plans import load_jobs

REQUIRED_TEXT = ("transfer_id", "source_country", "dest_country", "source_currency",
                 "dest_currency", "channel", "status")


def _number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _line_is_bad(line: str) -> bool:
    try:
        rec = json.loads(line)
    except ValueError:
        return True
    if not isinstance(rec, dict):
        return True
    if any(not isinstance(rec.get(k), str) for k in REQUIRED_TEXT):
        return True
    if "transfer_time" in rec and rec["transfer_time"] is not None and not isinstance(rec["transfer_time"], str):
        return True
    day = rec.get("transfer_date")
    if not isinstance(day, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", day):
        return True
    try:
        dt.date.fromisoformat(day)
    except ValueError:
        return True
    return not (_number(rec.get("amount")) and _number(rec.get("fee")))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_landing_audit_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lines = pd.read_parquet(os.path.join(data_dir, "transfer_landing.parquet"))
    lines = lines.drop_duplicates(["file_name", "line_no"])
    expected = {}
    for name, group in lines.groupby("file_name"):
        content = [l for l in group["line"] if l.strip()]
        bad = sum(_line_is_bad(l) for l in content)
        expected[name] = (len(content), bad, len(content) if bad == 0 else 0)
    got = {r["file_name"]: (r["lines"], r["bad_lines"], r["loaded_rows"])
           for r in load_jobs.landing_load_audit(spark, data_dir).collect()}
    assert got == expected


def _records(body: str):
    try:
        arr = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(arr, list):
        return None
    for e in arr:
        if not isinstance(e, dict) or not all(isinstance(e.get(k), str) for k in ("date", "base", "quote")):
            return None
        if not isinstance(e.get("rate"), (int, Decimal)) or isinstance(e.get("rate"), bool):
            return None
    return arr
