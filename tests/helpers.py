"""Small helpers shared by the tests."""

import json
import math
import re
import struct
import unicodedata

import duckdb
from pyspark.sql.readwriter import DataFrameWriter


def rows(df, *cols):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def expected_cleaning(text):
    """The cleaning rule, decided character by character."""
    if text is None or text.isspace():
        return text and ""
    filled = [i for i, c in enumerate(text) if not c.isspace()]
    out = ""
    for c in text[filled[0]:filled[-1] + 1].lower() if filled else "":
        if c.isspace():
            out += "" if out[-1:] == " " else " "
        elif c == "_" or unicodedata.category(c)[0] in "LN":
            out += c
    return out


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, as a signed int."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(word: str, num_features: int = 1 << 20) -> int:
    return murmur3_32(word.encode("utf-8")) % num_features


def python_well_formed(line: str, fields) -> bool:
    """Plain-Python statement of the well-formed line rule (blank lines excluded)."""
    def no_constants(x):
        raise ValueError(x)
    try:
        obj = json.loads(line, parse_constant=no_constants)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    for name, kind in fields:
        v = obj.get(name)
        if v is None:
            continue
        if kind == "string" and not isinstance(v, str):
            return False
        if kind == "float" and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return False
        if kind == "int" and (isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31):
            return False
        if kind == "timestamp" and not (isinstance(v, str) and re.fullmatch(
                r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d", v)):
            return False
        if kind == "map" and not (isinstance(v, dict) and all(isinstance(x, str) for x in v.values())):
            return False
    return True


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in ("reviews", "businesses", "enriched_rows", "json_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def plans_written(monkeypatch) -> list:
    """A list that gets the physical plan of every table written as Parquet from now on."""
    plans, write = [], DataFrameWriter.parquet

    def noted(self, *args, **options):
        plans.append(plan(self._df))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    return plans


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
