"""Normalization of metric labels and building, substation and meter codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.text import code_text, unicode_trim

# Live metric vocabulary: ordered substring rules over the trimmed, lower-cased
# label; the first rule with a hit wins. "t1" / "t2" are Latin, "т1" / "т2" Cyrillic.
METRIC_RULES = (
    ("SUPPLY", ("подач", "supply")),
    ("RETURN", ("обрат", "return")),
    ("CONSUMPTION", ("расход", "consumption", "за период", "потреблен")),
    ("T1", ("t1", "т1")),
    ("T2", ("t2", "т2")),
    ("PUMP_RUNTIME_HOURS", ("pump", "насос", "runtime")),
)

LIVE_METRICS = ("SUPPLY", "RETURN", "CONSUMPTION", "T1", "T2", "PUMP_RUNTIME_HOURS")


def normalize_metric(col: Column) -> Column:
    """Raw metric label -> live vocabulary; unknown labels become UPPER_SNAKE text.

    Blank gives NULL. ``Температура подачи`` is SUPPLY because the rules are
    substring matches in a fixed order.
    """
    # The cleaned label holds no conditional, and all rule tests sit in one
    # array evaluated unconditionally, so the label is computed once per row
    # (common subexpression); the first hit picks the metric.
    m = F.lower(unicode_trim(col))
    hits = []
    for _metric, needles in METRIC_RULES:
        hit = None
        for n in needles:
            c = m.contains(n)
            hit = c if hit is None else (hit | c)
        hits.append(hit)
    rule = F.array_position(F.array(*hits), True).cast("int")
    metrics = F.array(*(F.lit(metric) for metric, _ in METRIC_RULES))
    fallback = F.nullif(F.upper(F.regexp_replace(m, r"(?U)\s+", "_")), F.lit(""))
    return F.coalesce(F.get(metrics, rule - 1), fallback)


def normalize_entity_code(col: Column) -> Column:
    """Building / substation label -> upper-case code.

    Trim, blank -> NULL, NFKC, each run of characters that are not letters,
    digits or ``_`` -> one ``_``, upper case: ``Дом №5`` -> ``ДОМ_NO5``.
    """
    return F.nullif(F.upper(code_text(col)), F.lit(""))


def normalize_meter_code(col: Column) -> Column:
    """Meter label -> lower-case code, otherwise as :func:`normalize_entity_code`."""
    return F.nullif(F.lower(code_text(col)), F.lit(""))
