"""Core model: buildings <- substations (ITP) <- meters <- measurements.

Arrival order decides everything: a substation's building and a meter's
substation, metric and unit come from their first staged row, and for every
(meter, timestamp) only the first reading becomes a fact; later rows never
update it. "First" is the smallest ``order`` tuple, by default
``(file_path, row_num)``. All first-of-group picks are grouped aggregations
with map-side partial aggregation, so a hot key never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.keys import surrogate_key

BATCH_ORDER = ("file_path", "row_num")
STREAM_ORDER = ("modified_at", "file_path", "row_num")


def first_by_key(rows: DataFrame, key, payload, order=BATCH_ORDER) -> DataFrame:
    """For each ``key`` the ``payload`` columns of its first row in ``order``.

    ``min`` over a struct whose leading fields are the order columns; unlike
    ``first`` this is deterministic, and unlike ``min_by`` it keeps NULL payloads.
    """
    key = [key] if isinstance(key, str) else list(key)
    order = list(order)
    payload = [c for c in payload if c not in order and c not in key]
    first = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_first")
    return rows.groupBy(*key).agg(first).select(*key, *[F.col(f"_first.{c}").alias(c) for c in payload])


def upsert_buildings(staged: DataFrame, existing: DataFrame | None = None, districts: DataFrame | None = None) -> DataFrame:
    """Buildings not yet in ``existing``: ``building_id, external_code, district_id``.

    ``districts`` (``building_code, district``) is optional; without it the
    district is NULL.
    """
    codes = staged.select(F.col("building_code").alias("external_code")).distinct()
    if existing is not None:
        codes = codes.join(existing.select("external_code"), "external_code", "left_anti")
    if districts is not None:
        codes = codes.join(
            districts.select(F.col("building_code").alias("external_code"), F.col("district").alias("district_id")),
            "external_code",
            "left",
        )
    else:
        codes = codes.withColumn("district_id", F.lit(None).cast("string"))
    return codes.select(
        surrogate_key(F.lit("building"), F.col("external_code")).alias("building_id"), "external_code", "district_id"
    )


def upsert_itp(staged: DataFrame, existing: DataFrame | None = None, order=BATCH_ORDER) -> DataFrame:
    """Substations not yet in ``existing``, with the building of their first row:
    ``itp_id, building_id, external_code, building_code``."""
    firsts = first_by_key(staged, "itp_code", ["building_code"], order)
    if existing is not None:
        firsts = firsts.join(existing.select(F.col("external_code").alias("itp_code")), "itp_code", "left_anti")
    return firsts.select(
        surrogate_key(F.lit("itp"), F.col("itp_code")).alias("itp_id"),
        surrogate_key(F.lit("building"), F.col("building_code")).alias("building_id"),
        F.col("itp_code").alias("external_code"),
        "building_code",
    )


def meter_id(meter_key: str = "code"):
    """The meter id column for the chosen meter key (see :func:`upsert_meters`)."""
    if meter_key == "code":
        return surrogate_key(F.lit("meter"), F.col("meter_code"))
    if meter_key == "itp_code_metric":
        return surrogate_key(F.lit("meter"), F.col("itp_code"), F.col("meter_code"), F.col("metric"))
    raise ValueError(f"meter_key must be 'code' or 'itp_code_metric', got {meter_key!r}")


def upsert_meters(
    staged: DataFrame, existing: DataFrame | None = None, order=BATCH_ORDER, meter_key: str = "code"
) -> DataFrame:
    """Meters not yet in ``existing``, with substation, metric and unit of their first row:
    ``meter_id, itp_id, external_code, itp_code, metric, unit``.

    ``meter_key="itp_code_metric"`` keys a meter on (substation, code, metric)
    instead of the code alone, so one code may carry several metrics.
    """
    if meter_key == "code":
        firsts = first_by_key(staged, "meter_code", ["itp_code", "metric", "unit"], order)
    else:
        firsts = first_by_key(staged, ["itp_code", "meter_code", "metric"], ["unit"], order)
    firsts = firsts.withColumn("meter_id", meter_id(meter_key))
    if existing is not None:
        firsts = firsts.join(existing.select("meter_id"), "meter_id", "left_anti")
    return firsts.select(
        "meter_id",
        surrogate_key(F.lit("itp"), F.col("itp_code")).alias("itp_id"),
        F.col("meter_code").alias("external_code"),
        "itp_code",
        "metric",
        "unit",
    )


def first_arrivals(staged: DataFrame, order=BATCH_ORDER, meter_key: str = "code") -> DataFrame:
    """The first staged reading of every (meter, ts):
    ``meter_id, meter_code, ts, value, load_id, row_num`` plus the order columns."""
    key = ["meter_id", "ts"]
    extra = [c for c in ("meter_code", "load_id", "row_num", "source_file") if c not in order]
    first = F.min(F.struct(*[F.col(c) for c in list(order) + ["value"] + extra])).alias("_first")
    cols = list(order) + ["value"] + extra
    rows = staged.withColumn("meter_id", meter_id(meter_key))
    return rows.groupBy(*key).agg(first).select(*key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def append_new_measurements(
    existing: DataFrame | None, staged: DataFrame, order=BATCH_ORDER, meter_key: str = "code"
) -> DataFrame:
    """New facts: first arrivals whose (meter, ts) is not stored yet.

    Existing facts always win and are never updated. Output adds
    ``measurement_id`` and ``day`` (the UTC date of ``ts``, the table's partition).
    """
    new = first_arrivals(staged, order, meter_key)
    if existing is not None:
        new = new.join(existing.select("meter_id", "ts"), ["meter_id", "ts"], "left_anti")
    return new.select(
        surrogate_key(F.lit("measurement"), F.col("meter_id"), F.col("ts")).alias("measurement_id"),
        "meter_id",
        "meter_code",
        "ts",
        "value",
        *[c for c in new.columns if c not in ("meter_id", "meter_code", "ts", "value")],
        F.current_timestamp().alias("inserted_at"),
        F.to_date("ts").alias("day"),
    )


def facts_with_attributes(facts: DataFrame, meters: DataFrame, itp: DataFrame) -> DataFrame:
    """Facts with their meter's first substation, metric and unit and that
    substation's building: ``meter_code, ts, value, itp_code, building_code, metric, unit``.

    Dimensions are much smaller than facts; adaptive execution broadcasts them
    when their measured size allows and falls back to a sort-merge join otherwise.
    """
    m = meters.select("meter_id", "itp_code", "metric", "unit")
    i = itp.select(F.col("external_code").alias("itp_code"), "building_code")
    return (
        facts.select("meter_id", "meter_code", "ts", "value")
        .join(m, "meter_id", "left")
        .join(i, "itp_code", "left")
        .select("meter_code", "ts", "value", "itp_code", "building_code", "metric", "unit")
    )


def assign_keys(buildings: DataFrame, itp: DataFrame, meters: DataFrame) -> DataFrame:
    """``kind, code, id`` for every building, substation and meter code."""
    def ids(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col("external_code").alias("code")).distinct().withColumn(
            "id", surrogate_key(F.col("kind"), F.col("code"))
        )

    return ids(buildings, "building").unionByName(ids(itp, "itp")).unionByName(ids(meters, "meter"))


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Facts of ``after`` that ``before`` lacks or has otherwise: ``meter_code, ts, change`` ('added' or 'changed'),
    ``old_value, new_value, old_building_code, new_building_code, old_metric, new_metric, attributes_changed``.

    Both are facts with their meter's attributes (:func:`facts_with_attributes`).
    """
    attributes = ("itp_code", "building_code", "metric", "unit")
    side = lambda df, name: df.select("meter_code", "ts", F.struct("value", *attributes).alias(name))
    both = side(after, "new").join(side(before, "old"), ["meter_code", "ts"], "left")
    known = F.col("old").isNotNull()
    different = known & ~F.struct(*(F.col(f"old.{c}") for c in attributes)).eqNullSafe(F.struct(*(F.col(f"new.{c}") for c in attributes)))
    return both.where(~known | different | ~F.col("old.value").eqNullSafe(F.col("new.value"))).select(
        "meter_code", "ts", F.when(known, "changed").otherwise("added").alias("change"),
        *(F.col(f"{end}.{c}").alias(f"{end}_{c}") for c in ("value", "building_code", "metric") for end in ("old", "new")),
        different.alias("attributes_changed"),
    )
