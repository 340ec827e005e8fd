"""Numeric cell parsing."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.text import unicode_trim

# Cell texts that spreadsheet readers treat as a missing value (compared in lower case).
MISSING_TOKENS = ("", "na", "n/a", "#n/a", "null", "nan")

_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def asinh(x: Column) -> Column:
    """The inverse hyperbolic sine, finite for every number; an infinite one counts as the largest double.

    Spark's own gives minus infinity for negative numbers from about -1e8 on, and infinity above 1e154.
    """
    size = F.when(F.abs(x) == float("inf"), sys.float_info.max).otherwise(F.abs(x))
    return F.signum(x) * F.when(size < 1e8, F.asinh(size)).otherwise(F.log(size) + math.log(2))


def is_missing_token(col: Column) -> Column:
    return F.lower(unicode_trim(col)).isin(*MISSING_TOKENS)


def parse_number(col: Column) -> Column:
    """Text cell -> double, with decimal commas.

    The text is trimmed and every comma becomes a dot, so ``1,5`` is 1.5 and
    ``1,234`` is 1.234, while ``1 234,5`` and ``1,234.5`` are not numbers.
    Missing-value tokens, blanks and anything that is not a plain decimal with
    optional sign, fraction and exponent give NULL.
    """
    t = F.translate(unicode_trim(col), ",", ".")
    ok = t.rlike(_DECIMAL) & ~is_missing_token(col)
    return F.when(ok, t.try_cast("double"))
