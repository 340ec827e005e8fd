"""Unicode-aware text helpers built on Spark SQL functions.

Python's ``str.strip`` removes every Unicode white-space character plus the
ASCII separators 0x1C-0x1F; Spark's ``trim`` removes only spaces, so trimming
uses ``btrim`` with that character set. Spark has no NFKC normalization, so Arrow UDFs do it.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

# Every character Python's str.isspace accepts: ASCII white space, the
# separators 0x1C-0x1F, NEL, no-break space and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

def unicode_trim(col: Column) -> Column:
    """Strip leading and trailing Unicode white space, as ``str.strip`` does."""
    return F.btrim(col, F.lit(WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """NULL for NULL, empty or white-space-only text, else the trimmed text."""
    t = unicode_trim(col)
    return F.when(t != "", t)


def _each_once(texts: pa.Array, change) -> pa.Array:
    """``change`` of every text. Labels repeat from row to row, so each different text of a batch is changed once."""
    coded = texts.dictionary_encode()
    return pa.array([change(t) for t in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


@arrow_udf(StringType())
def nfkc(texts: pa.Array) -> pa.Array:
    """Unicode NFKC normalization."""
    return _each_once(texts, lambda t: unicodedata.normalize("NFKC", t))


@arrow_udf(StringType())
def code_text(labels: pa.Array) -> pa.Array:
    """The trimmed label in NFKC, with ``_`` for each run of characters that are not letters, digits or ``_``."""
    return _each_once(labels, lambda t: re.sub(r"\W+", "_", unicodedata.normalize("NFKC", t.strip())))
