"""From raw sheet rows to staged readings.

Column roles are chosen per file from header keywords, cells are parsed and
normalized, missing identities are filled from the file name, and rows with a
missing timestamp or value are quarantined rather than failing their file.
All steps are narrow (per-row) transformations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.codes import normalize_entity_code, normalize_meter_code, normalize_metric
from meterflow.functions.numbers import parse_number
from meterflow.functions.text import blank_to_null, unicode_trim
from meterflow.functions.timestamps import coerce_timestamp
from meterflow.sources.drop import file_name

# Header keywords per role, in priority order. A role takes the leftmost header
# whose lower-cased text contains the first keyword that occurs in any header.
ROLE_KEYWORDS = {
    "ts": ("ts", "timestamp", "time", "дата", "время", "date"),
    "building": ("building", "дом", "здание"),
    "itp": ("itp", "итп"),
    "meter": ("meter", "счетчик", "meter_code"),
    "metric": ("metric", "метрика", "тип", "параметр"),
    "value": ("value", "значение", "потребление", "потребление за период", "показания"),
    "unit": ("unit", "ед", "u", "единица"),
}
ROLES = tuple(ROLE_KEYWORDS)

# Header keywords of date-like columns for the detected reading range of a file.
RANGE_KEYWORDS = ("ts", "time", "date", "дата", "время")

RAW_COLUMNS = ("file_path", "row_num", "headers", "cells", "error")
STAGED_COLUMNS = (
    "load_id", "source_file", "row_num", "ts", "building_code", "itp_code", "meter_code", "metric", "value", "unit",
)
QUALITY_COLUMNS = STAGED_COLUMNS + ("quality", "reason", "inserted_at")

_SEP = "\u0001"


def _joined_headers(headers: Column) -> Column:
    return F.lower(F.array_join(headers, _SEP, ""))


def role_position(joined: Column, role: str) -> Column:
    """1-based column of the leftmost header with the first keyword of ``role`` that occurs in any header, NULL if none.

    ``joined`` is the lower-cased header row joined by a separator that no
    keyword contains; the column is one plus the separators before the hit, which
    is located for that keyword only. Every role tests its first keyword without
    a condition, so a shared ``joined`` is computed once per row.
    """
    keywords = [F.lit(k) for k in ROLE_KEYWORDS[role]]
    before = F.call_function("substring_index", joined, F.coalesce(*(F.when(F.contains(joined, k), k) for k in keywords)), F.lit(1))
    return F.octet_length(before) - F.octet_length(F.replace(before, F.lit(_SEP), F.lit(""))) + 1


def with_role_positions(raw: DataFrame) -> DataFrame:
    """Adds ``<role>_col``: the 1-based column of each role, NULL if none."""
    joined = _joined_headers(F.col("headers"))
    return raw.select("*", *(role_position(joined, r).alias(f"{r}_col") for r in ROLES))


def resolve_columns(raw: DataFrame) -> DataFrame:
    """One row per file with headers: the 1-based column of each role, NULL if none."""
    files = raw.where(F.col("headers").isNotNull()).select("file_path", "headers").dropDuplicates(["file_path"])
    return with_role_positions(files).drop("headers")


def role_cell(role: str) -> Column:
    return F.try_element_at(F.col("cells"), F.col(f"{role}_col"))


def named_position(names) -> Column:
    """1-based position of the leftmost header that is one of ``names`` (trimmed, in any case), NULL if none.

    ``plain_headers`` holds the trimmed lower-case headers, made once per row for all roles.
    """
    found = [F.nullif(F.array_position("plain_headers", n.strip().lower()), F.lit(0)) for n in names]
    return F.array_min(F.array(*found)).cast("int")


def role_cells(raw: DataFrame, source_headers=None) -> DataFrame:
    """Data rows with the raw text of each role: ``raw_<role>`` columns.

    ``source_headers`` names the headers of a role, such as ``{"meter": ["счётчик"]}``, and
    comes before the keywords in files that have one of them. The roles ``date`` and
    ``time`` together give the timestamp; it is missing where either cell is.
    """
    rows = with_role_positions(raw.where(F.col("row_num").isNotNull()))
    named = {role: named_position(names) for role, names in (source_headers or {}).items()}
    if named:
        rows = rows.withColumn("plain_headers", F.transform("headers", lambda h: F.lower(unicode_trim(h))))
    rows = rows.withColumns({f"{r}_col": F.coalesce(named[r], f"{r}_col") for r in ROLES if r in named})
    cells = {r: role_cell(r) for r in ROLES}
    if "date" in named and "time" in named:
        rows = rows.withColumns({"date_col": named["date"], "time_col": named["time"]})
        both = F.concat(blank_to_null(role_cell("date")), F.lit(" "), blank_to_null(role_cell("time")))
        cells["ts"] = F.when(F.col("date_col").isNotNull() & F.col("time_col").isNotNull(), both).otherwise(cells["ts"])
    return rows.select("file_path", "row_num", *(cell.alias(f"raw_{r}") for r, cell in cells.items()))


def _trimmed_cells(cells: DataFrame) -> DataFrame:
    """Times, metrics and values trimmed once, in their own projection, before parsing."""
    return cells.withColumns({f"raw_{r}": unicode_trim(F.col(f"raw_{r}")) for r in ("ts", "metric", "value")})


def building_default(name: Column) -> Column:
    low = F.lower(name)
    return (
        F.when(low.contains("хвс"), F.lit("BUILDING_XVS"))
        .when(low.contains("гвс"), F.lit("BUILDING_GVS"))
        .otherwise(F.lit("UNKNOWN"))
    )


def meter_default(name: Column) -> Column:
    """The file name with every ``.xlsx``, then every ``.xls`` removed (case-sensitive)."""
    return F.replace(F.replace(name, F.lit(".xlsx"), F.lit("")), F.lit(".xls"), F.lit(""))


def fill_identity(files: DataFrame) -> DataFrame:
    """Per-file identity defaults for rows with no building, ITP, meter or metric."""
    name = file_name(F.col("file_path"))
    b = building_default(name)
    return files.select(
        "file_path",
        b.alias("building_default"),
        F.concat(b, F.lit("_ITP")).alias("itp_default"),
        meter_default(name).alias("meter_default"),
        F.lit("CONSUMPTION").alias("metric_default"),
    )


def parse_cells(cells: DataFrame, tz: str = "UTC", day_first: bool = False) -> DataFrame:
    """Role cells -> parsed, normalized reading columns with file-name defaults.

    Naive timestamps are wall times in ``tz``."""
    raw_unit = F.col("raw_unit")
    parsed = _trimmed_cells(cells).select(
        "file_path",
        file_name(F.col("file_path")).alias("source_file"),
        "row_num",
        coerce_timestamp(F.col("raw_ts"), day_first, tz).alias("ts"),
        normalize_entity_code(F.col("raw_building")).alias("_building"),
        normalize_entity_code(F.col("raw_itp")).alias("_itp"),
        normalize_meter_code(F.col("raw_meter")).alias("_meter"),
        normalize_metric(F.col("raw_metric")).alias("_metric"),
        parse_number(F.col("raw_value")).alias("value"),
        F.when(raw_unit.isNotNull() & (raw_unit != ""), unicode_trim(raw_unit)).alias("unit"),
    )
    name = F.col("source_file")
    with_building = parsed.withColumn("building_code", F.coalesce("_building", building_default(name)))
    return with_building.select(
        "file_path",
        "source_file",
        "row_num",
        "ts",
        "building_code",
        F.coalesce("_itp", F.concat(F.col("building_code"), F.lit("_ITP"))).alias("itp_code"),
        F.coalesce("_meter", meter_default(name)).alias("meter_code"),
        F.coalesce("_metric", F.lit("CONSUMPTION")).alias("metric"),
        "value",
        "unit",
    )


def parse_readings(raw: DataFrame, loads: DataFrame, tz: str = "UTC", source_headers=None, day_first: bool = False) -> DataFrame:
    """Raw rows -> one parsed reading per data row.

    ``loads`` is the load registry (``load_id, file_path`` and optionally
    ``modified_at``); it is joined on ``file_path`` to tag each row with its
    load. Output: the ten staged columns plus ``file_path`` (and
    ``modified_at`` when the registry has it), which give the arrival order.
    ``source_headers`` are explained at :func:`role_cells`, ``day_first`` at ``coerce_timestamp``.
    """
    keep = [c for c in ("load_id", "file_path", "modified_at") if c in loads.columns]
    parsed = parse_cells(role_cells(raw, source_headers), tz, day_first)
    return parsed.join(loads.select(*keep), "file_path", "inner").select(
        *STAGED_COLUMNS, *[c for c in keep if c != "load_id"]
    )


def gate_staged(parsed: DataFrame, on_invalid: str = "quarantine") -> DataFrame:
    """Quality flags: ``quality`` = 'bad' when ``ts`` or ``value`` is NULL, else 'ok';
    ``reason`` lists ``null_ts``, ``null_value`` (NULL when ok).

    ``on_invalid="reject_load"`` instead drops every row of a load that has a
    bad row (the all-or-nothing behaviour of a per-file transaction).
    """
    reason = F.concat_ws(
        ",",
        F.when(F.col("ts").isNull(), F.lit("null_ts")),
        F.when(F.col("value").isNull(), F.lit("null_value")),
    )
    gated = parsed.withColumn("reason", F.when(reason != "", reason)).withColumn(
        "quality", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("bad"))
    )
    if on_invalid == "quarantine":
        return gated
    if on_invalid == "reject_load":
        bad_loads = gated.where(F.col("quality") == "bad").select("load_id").distinct()
        return gated.join(bad_loads, "load_id", "left_anti")
    raise ValueError(f"on_invalid must be 'quarantine' or 'reject_load', got {on_invalid!r}")


def _nonblank(c: Column) -> Column:
    return F.when(c != "", c)


def apply_load_defaults(staged: DataFrame) -> DataFrame:
    """Second set of defaults, for NULL or empty identity and unit fields before loading."""
    b = F.coalesce(_nonblank(F.col("building_code")), F.lit("UNKNOWN_BUILDING"))
    i = F.coalesce(_nonblank(F.col("itp_code")), F.concat(b, F.lit("_ITP")))
    m = F.coalesce(_nonblank(F.col("meter_code")), F.concat(i, F.lit("_METER")))
    return (
        staged.withColumn("building_code", b)
        .withColumn("itp_code", i)
        .withColumn("meter_code", m)
        .withColumn("metric", F.coalesce(_nonblank(F.col("metric")), F.lit("consumption")))
        .withColumn("unit", F.coalesce(_nonblank(F.col("unit")), F.lit("m3")))
    )


def staged_readings(parsed: DataFrame) -> DataFrame:
    """Rows ready to load: quality 'ok' with load defaults applied."""
    return apply_load_defaults(gate_staged(parsed).where(F.col("quality") == "ok"))


def enrich_time(staged: DataFrame) -> DataFrame:
    """Hour bucket, weekday (Monday 0 ... Sunday 6) and weekend flag per staged row."""
    dow = F.weekday("ts")
    return staged.select(
        "load_id",
        "row_num",
        F.date_trunc("hour", "ts").alias("ts_hour"),
        dow.alias("dow"),
        (dow >= 5).alias("is_weekend"),
        F.current_timestamp().alias("inserted_at"),
    )
