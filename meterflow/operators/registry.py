"""The building register: districts and register numbers per building code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.codes import normalize_entity_code
from meterflow.functions.text import unicode_trim
from meterflow.operators.asof import as_of_join


def building_district_map(registry: DataFrame) -> DataFrame:
    """One district per building code: ``building_code, district, unom, records``.

    The code is the normalized building label. Among records with a district,
    the latest ``valid_from`` wins, ties by the larger ``record_id``; the
    district is trimmed, case kept. ``records`` counts every record of the
    code, those without a district included.
    """
    recs = registry.select(
        normalize_entity_code(F.col("building_label")).alias("building_code"),
        unicode_trim(F.col("district")).alias("district"),
        "unom",
        "valid_from",
        "record_id",
    ).where(F.col("building_code").isNotNull())
    latest = F.max(
        F.when(
            F.col("district").isNotNull(),
            F.struct("valid_from", "record_id", "district", "unom"),
        )
    ).alias("latest")
    return (
        recs.groupBy("building_code")
        .agg(latest, F.count("*").alias("records"))
        .where(F.col("latest").isNotNull())
        .select("building_code", "latest.district", "latest.unom", "records")
    )


def registry_district_conflicts(registry: DataFrame) -> DataFrame:
    """Register numbers whose records name different districts (compared trimmed,
    lower-cased): ``unom, districts, records``."""
    d = F.lower(unicode_trim(F.col("district")))
    return (
        registry.where(F.col("unom").isNotNull())
        .groupBy("unom")
        .agg(F.count_distinct(d).alias("districts"), F.count("*").alias("records"))
        .where(F.col("districts") >= 2)
    )


def canonical_codes(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """``rows`` with their ``building_code`` replaced by its canonical one, where ``aliases`` has one."""
    codes = aliases.select("building_code", "canonical_code")
    named = rows.join(codes, "building_code", "left").withColumn("building_code", F.coalesce("canonical_code", "building_code"))
    return named.select(*rows.columns)


def district_history(hourly: DataFrame, registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """Daily balances of districts as they were: ``day, district, buildings, supply, return, consumption, loss``.

    Each hour of a building counts for the district that its latest register record named at
    that time, so a record never changes what was before it. Records without a district say
    nothing. Hours before a building's first record have no district; they form a group of
    their own, so the districts of a day add up to its total.
    """
    district = F.lower(unicode_trim(F.col("district")))
    records = registry.select(normalize_entity_code(F.col("building_label")).alias("building_code"), "valid_from", "record_id", district.alias("district"))
    records = canonical_codes(records.where("building_code is not null and district is not null and district <> ''"), aliases)
    placed = as_of_join(canonical_codes(hourly, aliases), records, "building_code", "hour", "valid_from", ["district"], order=["record_id"])
    sums = [F.sum(c).alias(c) for c in ("supply", "return", "consumption")]
    # Each building once a day and district first, so that buildings are counted without a second shuffle of hours.
    buildings = placed.groupBy(F.date_trunc("day", "hour").alias("day"), "district", "building_code").agg(*sums)
    found = buildings.groupBy("day", "district").agg(F.count("*").alias("buildings"), *sums)
    return found.withColumn("loss", F.col("supply") - F.col("return"))
