"""Lenient text-to-number casts of the interchange table.

The analysis job reads every interchange column as text and casts nine of
them. Bad values become null instead of failing the job, whatever the
session's ANSI setting:

* floats take trimmed decimal or exponent text, or the words nan / infinity
  (optionally signed, any case); anything else is null;
* ints take trimmed decimal text truncated toward zero ('3.7' -> 3,
  '-3.7' -> -3); exponent forms, junk and values beyond 32 bits are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"
_FLOAT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_FLOAT_WORDS = r"^(?i)([+-]?(inf|infinity)|nan)$"
_TIMESTAMP = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c) -> Column:
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def lenient_float(c) -> Column:
    t = _trimmed(c)
    ok = t.rlike(_FLOAT) | t.rlike(_FLOAT_WORDS)
    return F.when(ok, t.try_cast("float"))


def lenient_int(c) -> Column:
    t = _trimmed(c)
    whole = F.regexp_extract(t, r"^([+-]?)(\d*)", 2)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.when(whole == "", F.lit("0")).otherwise(F.concat(sign, whole))
    return F.when(t.rlike(_DECIMAL), digits.try_cast("int"))


def parse_timestamp(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to timestamp_ntz; anything else is null."""
    t = _col(c)
    parts = [F.substring(t, p, n).cast("int") for p, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    sec = F.substring(t, 18, 2).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(*parts, sec)
    return F.when(t.rlike(_TIMESTAMP), made)
