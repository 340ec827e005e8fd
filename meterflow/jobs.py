"""Jobs: one function per published query, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw input tables as Parquet: ``meter_sheets`` (decoded
workbook rows), ``drop_files`` (the drop listing with CSV bytes),
``building_registry`` and ``incident_marks``. Each job returns a DataFrame.
Jobs with persisted steps write a fresh warehouse below the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.codes import normalize_entity_code, normalize_meter_code, normalize_metric
from meterflow.functions.numbers import parse_number
from meterflow.functions.timestamps import coerce_timestamp, parse_iso_timestamp, utc_to_local
from meterflow.functions.units import canonicalize_metric_unit, is_reasonable_value, normalize_unit
from meterflow.operators import balances as bal
from meterflow.operators import core, incidents, leaks, loads, models, parse, quality, registry, reports, revisions, shifts
from meterflow.operators.features import attach_time_attributes as attach
from meterflow.operators.registry import building_district_map as _district_map
from meterflow.operators.registry import registry_district_conflicts as _district_conflicts
from meterflow.plans import etl
from meterflow.plans.pipeline import Inputs, Pipeline
from meterflow.plans.warehouse import Warehouse
from meterflow.session import cut_lineage, new_run_dir
from meterflow.sources import drop
from meterflow.sources.csv_scan import scan_csv_exports as _scan_csv
from meterflow.sources.sheets import scan_workbooks as _scan_workbooks
from meterflow.sources.sheets import unlisted_workbooks

# Parameters of the published jobs.
GLOB_PATTERNS = ("*.xlsx", "*.csv", "ведомость*", "")
HISTORY_CUTOFF = "2025-01-01"           # folders before this day form the existing state
REPROCESS_FOLDER = "2025-01-15"          # day folder whose loads are re-run
WITHDRAWN_RANGE = ("2025-01-01", "2025-01-31")
RESTORED_RANGE = ("2025-01-01", "2025-01-15")
SOURCE_HEADERS = {"meter": ("счётчик",), "date": ("date",), "time": ("time",)}
BUSINESS_ZONE = "Europe/Moscow"
BACKFILL_RANGE = ("2024-12-01", "2024-12-31")
FORECAST_HORIZON = ("2025-03-25 00:00:00", "2025-03-31 23:00:00")
RISK_SPLIT = "2025-02-15 00:00:00"
FIRST_VERDICTS_UNTIL = "2025-01-01 00:00:00"
OPEN_INCIDENT_END = "2025-04-01 00:00:00"
UNKNOWN_LOAD_ID = "00000000000000000000000000000000"


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def _pipeline(spark: SparkSession, data_dir: str, **kw) -> Pipeline:
    return Pipeline.from_inputs(_inputs(spark, data_dir), **kw)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


def _folder_before(day: str):
    return drop.folder_day(F.col("file_path")) < F.lit(day).cast("date")


def _folder_within(days: tuple[str, str]):
    return drop.folder_day(F.col("file_path")).between(*(F.lit(day).cast("date") for day in days))


def _folder_is(day: str):
    return drop.folder_day(F.col("file_path")) == F.lit(day).cast("date")


# --- balances and features -------------------------------------------------

def daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building and UTC day: supply, return, consumption and loss."""
    return _pipeline(spark, data_dir).daily


def hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building and hour: supply, return, consumption and loss."""
    return _pipeline(spark, data_dir).hourly


def ml_daily_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline(spark, data_dir).ml_daily_by_building


def ml_hourly_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline(spark, data_dir).ml_hourly_by_building


def ml_hourly_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline(spark, data_dir).ml_hourly_by_district


def building_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return bal.building_monthly_balance(_pipeline(spark, data_dir).daily)


def district_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    return bal.district_daily_balance(p.daily, p.buildings)


def attach_time_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    rows = p.hourly.select("building_code", F.col("hour").alias("ts"), "supply")
    return attach(rows, "ts").select(
        "building_code", "ts", "supply", "day_night", "month", "season", "is_weekend"
    )


def attach_district(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    return bal.attach_district(p.hourly, p.buildings, "hour")


def measurements_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline(spark, data_dir).flat


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: rows parsed, rows with quality ok, rows enriched and facts inserted."""
    p = _pipeline(spark, data_dir)
    parsed = p.gated.groupBy("load_id").agg(
        F.count("*").alias("parsed"), F.count_if(F.col("quality") == "ok").alias("ok")
    )
    enriched = p.enriched.groupBy("load_id").agg(F.count("*").alias("enriched"))
    inserted = p.facts.groupBy("load_id").agg(F.count("*").alias("inserted"))
    reg = p.listing.select("load_id", "file_path")
    out = reg.join(parsed, "load_id", "left").join(enriched, "load_id", "left").join(inserted, "load_id", "left")
    return out.select(
        "load_id", "file_path", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("parsed", "ok", "enriched", "inserted"))
    )


# --- core model --------------------------------------------------------------

def upsert_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline(spark, data_dir).buildings


def upsert_itp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline(spark, data_dir).itp.select(F.col("external_code").alias("itp_code"), "building_code")


def upsert_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline(spark, data_dir).meters.select(
        F.col("external_code").alias("meter_code"), "itp_code", "metric", "unit"
    )


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    return core.assign_keys(p.buildings, p.itp, p.meters)


def append_new_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts appended by the files dated from the cut-off on, on top of the earlier files' facts."""
    inputs = _inputs(spark, data_dir)
    before = Pipeline.from_inputs(inputs, file_filter=_folder_before(HISTORY_CUTOFF))
    after = Pipeline.from_inputs(inputs, file_filter=~_folder_before(HISTORY_CUTOFF) | drop.folder_day(F.col("file_path")).isNull())
    new = core.append_new_measurements(before.facts, after.staged)
    return new.select("meter_code", "ts", "value")


def load_core_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes buildings, itp, meters and measurements; returns facts with their meter's attributes."""
    return _load_core(_warehouse(spark, "core"), _pipeline(spark, data_dir))


def load_with_source_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the core model with named headers where keywords misread a layout, and dotted dates day first."""
    return _load_core(_warehouse(spark, "mapped"), _pipeline(spark, data_dir, source_headers=SOURCE_HEADERS, day_first=True))


def _load_core(wh: Warehouse, p: Pipeline) -> DataFrame:
    new = etl.ingest(wh, p)
    ids = etl.parse_normalize_loads(wh, p, new.select("load_id"))
    etl.enrich_time_features(wh, p, ids)
    etl.load_core_model(wh, p)
    return etl.core_facts_with_attributes(wh)


def publish_core_views(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    wh = _warehouse(spark, "publish")
    new = etl.ingest(wh, p)
    etl.parse_normalize_loads(wh, p, new.select("load_id"))
    etl.load_core_model(wh, p)
    return etl.publish(wh)


def run_etl_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.run_etl(_warehouse(spark, "etl"), _pipeline(spark, data_dir))


def refresh_feature_views(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "features")
    etl.run_etl(wh, _pipeline(spark, data_dir))
    return etl.refresh_feature_views(wh)


def backfill_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterflow.plans.backfill import backfill

    return backfill(_warehouse(spark, "backfill"), _inputs(spark, data_dir), *BACKFILL_RANGE)


# --- staging -----------------------------------------------------------------

def ingest_raw_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "ingest")
    etl.ingest(wh, _pipeline(spark, data_dir))
    return wh.read("load_registry").select(*loads.REGISTRY_COLUMNS)


def profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    return loads.profile_files(p.raw, p.listing).select("file_path", "rows", "detected_from", "detected_to")


def register_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a second ingest over all files adds after a first ingest of the files before the cut-off."""
    inputs = _inputs(spark, data_dir)
    wh = _warehouse(spark, "register")
    etl.ingest(wh, Pipeline.from_inputs(inputs, file_filter=_folder_before(HISTORY_CUTOFF)))
    new = etl.ingest(wh, Pipeline.from_inputs(inputs))
    return new.select(*loads.REGISTRY_COLUMNS[:-1])


def parse_normalize_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    wh = _warehouse(spark, "parse")
    etl.ingest(wh, p)
    etl.parse_normalize_loads(wh, p)
    return wh.read("staged")


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline(spark, data_dir).parsed.select(*parse.STAGED_COLUMNS)


def gate_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every load with quarantine: bad rows are flagged and also written to ``quarantine``."""
    p, wh = _pipeline(spark, data_dir), _warehouse(spark, "gate")
    etl.ingest(wh, p)
    etl.parse_normalize_loads(wh, p)
    return wh.read("staged").select("load_id", "row_num", "quality", "reason")


def apply_load_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    return parse.apply_load_defaults(p.gated).select(
        "load_id", "row_num", "building_code", "itp_code", "meter_code", "metric", "unit"
    )


def enrich_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and enrich every load; the enriched rows of each processed load are replaced."""
    p, wh = _pipeline(spark, data_dir), _warehouse(spark, "enrich")
    etl.ingest(wh, p)
    etl.enrich_time_features(wh, p, etl.parse_normalize_loads(wh, p))
    return wh.read("enriched")


def select_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    ids = p.listing.where(_folder_is(REPROCESS_FOLDER)).select("load_id").unionByName(
        spark.createDataFrame([(UNKNOWN_LOAD_ID,)], "load_id string")
    )
    return loads.select_loads(p.gated, ids).select("load_id", "source_file", "row_num", "ts", "value")


def replace_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    p = Pipeline.from_inputs(inputs)
    fresh = Pipeline.from_inputs(inputs, file_filter=_folder_is(REPROCESS_FOLDER))
    ids = p.listing.where(_folder_is(REPROCESS_FOLDER)).select("load_id")
    table = p.gated.select("load_id", "row_num", "value")
    return loads.replace_loads(table, fresh.gated.select("load_id", "row_num", "value"), ids)


def reprocess_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full run, then parse and enrich the loads of one day folder again."""
    inputs = _inputs(spark, data_dir)
    p = Pipeline.from_inputs(inputs)
    wh = _warehouse(spark, "reprocess")
    etl.run_etl(wh, p)
    again = Pipeline.from_inputs(inputs, file_filter=_folder_is(REPROCESS_FOLDER))
    ids = again.listing.select("load_id")
    done = etl.parse_normalize_loads(wh, again, ids)
    etl.enrich_time_features(wh, again, done)
    return wh.read("staged").select(*parse.STAGED_COLUMNS)


# --- scalar functions over the raw cells --------------------------------------

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role cells of every decoded workbook data row."""
    return parse.role_cells(_inputs(spark, data_dir).meter_sheets)


def _all_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role cells of every parsed source row (workbooks and CSV exports)."""
    return parse.role_cells(_pipeline(spark, data_dir).raw)


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.resolve_columns(_inputs(spark, data_dir).meter_sheets)


def parse_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cells(spark, data_dir)
    return c.select("file_path", "row_num", F.col("raw_value").alias("raw"), parse_number(F.col("raw_value")).alias("value"))


def coerce_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cells(spark, data_dir)
    return c.select("file_path", "row_num", F.col("raw_ts").alias("raw"), coerce_timestamp(F.col("raw_ts")).alias("ts"))


def parse_iso_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cells(spark, data_dir)
    return c.select("file_path", "row_num", parse_iso_timestamp(F.col("raw_ts")).alias("iso"))


def normalize_metric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _cells(spark, data_dir).select(F.col("raw_metric")).distinct()
    return raw.select("raw_metric", normalize_metric(F.col("raw_metric")).alias("metric"))


def normalize_entity_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cells(spark, data_dir)
    raw = c.select(F.col("raw_building").alias("raw")).unionByName(c.select(F.col("raw_itp").alias("raw"))).distinct()
    return raw.select("raw", normalize_entity_code(F.col("raw")).alias("code"))


def normalize_meter_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _cells(spark, data_dir).select(F.col("raw_meter").alias("raw")).distinct()
    return raw.select("raw", normalize_meter_code(F.col("raw")).alias("code"))


def normalize_unit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _cells(spark, data_dir).select(F.col("raw_unit")).distinct()
    return raw.select("raw_unit", normalize_unit(F.col("raw_unit")).alias("unit"))


def canonicalize_metric_unit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _cells(spark, data_dir).select("raw_metric", "raw_unit").distinct()
    c = canonicalize_metric_unit(F.col("raw_metric"), F.col("raw_unit"))
    return pairs.select("raw_metric", "raw_unit", c["metric"].alias("metric"), c["unit"].alias("unit"))


def fill_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _inputs(spark, data_dir).meter_sheets.select("file_path").distinct()
    return parse.fill_identity(files)


def is_reasonable_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    metric = canonicalize_metric_unit(F.col("metric"), F.col("unit"))["metric"]
    return p.gated.select(
        "load_id", "row_num", metric.alias("metric"), "value",
    ).withColumn("reasonable", is_reasonable_value(F.col("metric"), F.col("value")))


# --- files ----------------------------------------------------------------------

def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop.discover_files(_inputs(spark, data_dir).drop_files)


def glob_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop.glob_files(_inputs(spark, data_dir).drop_files, GLOB_PATTERNS)


def fingerprint_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop.fingerprint_files(_inputs(spark, data_dir).drop_files)


def duplicate_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop.duplicate_upload_files(_inputs(spark, data_dir).drop_files)


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_workbooks(_inputs(spark, data_dir).meter_sheets)


def scan_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_csv(_inputs(spark, data_dir).drop_files)


# --- quality ----------------------------------------------------------------------

def expect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the columns of the staged table as it is stored."""
    p, wh = _pipeline(spark, data_dir), _warehouse(spark, "columns")
    etl.ingest(wh, p)
    etl.parse_normalize_loads(wh, p)
    return quality.expect_columns(spark, wh.read("staged"))


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    staged = quality.not_null_counts(p.gated, quality.SUITE_NOT_NULL)
    hb = quality.not_null_counts(p.ml_hourly_by_building, ["ts", "building_code"], "not_null_ml_hourly_by_building_")
    hd = quality.not_null_counts(p.ml_hourly_by_district, ["ts"], "not_null_ml_hourly_by_district_")
    return staged.unionByName(hb).unionByName(hd)


def expect_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    return (
        quality.unique_check(p.gated, quality.SUITE_UNIQUE, "unique_ts_meter_metric_file")
        .unionByName(quality.unique_check(p.ml_hourly_by_building, ["ts", "building_code"], "unique_ml_hourly_by_building"))
        .unionByName(quality.unique_check(p.ml_daily_by_building, ["ts", "building_code"], "unique_ml_daily_by_building"))
    )


def expect_between_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.expect_between_temperatures(_pipeline(spark, data_dir).gated)


def expect_min_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.expect_min_nonnegative(_pipeline(spark, data_dir).gated)


def expect_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    wh = _warehouse(spark, "keys")
    new = etl.ingest(wh, p)
    etl.parse_normalize_loads(wh, p, new.select("load_id"))
    etl.load_core_model(wh, p)
    return quality.expect_keys(wh.read("buildings"), wh.read("itp"), wh.read("meters"), wh.read("measurements"))


def quality_checkpoint_run(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    wh = _warehouse(spark, "quality")
    etl.ingest(wh, p)
    etl.parse_normalize_loads(wh, p)
    return etl.quality_checkpoint(wh)


# --- reports ------------------------------------------------------------------------

def header_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    rows = inputs.meter_sheets.select(*parse.RAW_COLUMNS).unionByName(_scan_csv(inputs.drop_files))
    return reports.header_layout_census(rows)


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_failure_report(_pipeline(spark, data_dir).gated)


def duplicate_reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_reading_conflicts(_pipeline(spark, data_dir).staged)


def meter_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.meter_attribute_conflicts(_pipeline(spark, data_dir).staged)


def late_file_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_file_days(_pipeline(spark, data_dir).staged)


def unit_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unit_spelling_report(_all_cells(spark, data_dir))


def metric_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metric_label_map(_all_cells(spark, data_dir))


def meter_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.meter_reporting_gaps(_pipeline(spark, data_dir).facts)


def meter_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.meter_last_reading(_pipeline(spark, data_dir).facts_attr)


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.implausible_readings(_pipeline(spark, data_dir).staged)


def delta_t_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delta_t_band(_pipeline(spark, data_dir).facts_attr)


def hourly_daily_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    return reports.hourly_daily_rollup_check(p.hourly, p.daily)


def top_loss_buildings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_loss_buildings_daily(_pipeline(spark, data_dir).daily)


def loss_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_anomaly_flags(_pipeline(spark, data_dir).hourly)


def day_night_consumption_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_night_split(_pipeline(spark, data_dir).hourly)


def hourly_profile_by_daytype(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_profile_by_daytype(_pipeline(spark, data_dir).hourly)


def approx_meters_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipeline(spark, data_dir)
    return reports.approx_meters_reporting(p.facts_attr, p.buildings)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_value_quantiles(_pipeline(spark, data_dir).staged)


def building_alias_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.building_alias_components(_pipeline(spark, data_dir).staged)


def building_district_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _district_map(_inputs(spark, data_dir).building_registry)


def registry_district_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _district_conflicts(_inputs(spark, data_dir).building_registry)


def meter_counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops of cumulative counters (pump runtime hours) between consecutive facts of a meter."""
    return reports.counter_resets(_pipeline(spark, data_dir).facts_attr)


def cold_hot_mismatch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substation days on which cold-water inlet and hot-water building meter disagree by more than 10 %."""
    return reports.cold_hot_mismatch(_inputs(spark, data_dir).table("water_meter_readings"))


def pump_stop_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substation hours in which the pump stands still while supply flows."""
    return reports.pump_stop_hours(_pipeline(spark, data_dir).facts_attr)


def incident_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much water each confirmed incident cost beyond its building's normal loss."""
    inputs = _inputs(spark, data_dir)
    p = Pipeline.from_inputs(inputs)
    aliases = reports.building_alias_resolution(reports.building_alias_components(p.staged), p.building_registry)
    return reports.incident_impact(p.hourly, inputs.incident_marks, aliases, OPEN_INCIDENT_END)


def building_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical code of every building spelling, as the building register has it."""
    p = _pipeline(spark, data_dir)
    return reports.building_alias_resolution(reports.building_alias_components(p.staged), p.building_registry)


def withdraw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full run, then take the files of one month's folders back out; returns the daily balance."""
    p, wh = _pipeline(spark, data_dir), _warehouse(spark, "withdraw")
    etl.run_etl(wh, p)
    return etl.set_withdrawn(wh, p, p.listing.where(_folder_within(WITHDRAWN_RANGE)))


def restore_withdrawn_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring half of a withdrawn month's files back; returns the facts that this adds or changes."""
    p, wh = _pipeline(spark, data_dir), _warehouse(spark, "restore")
    etl.run_etl(wh, p)
    etl.set_withdrawn(wh, p, p.listing.where(_folder_within(WITHDRAWN_RANGE)))
    return etl.restore_loads(wh, p, p.listing.where(_folder_within(RESTORED_RANGE)))


def publish_local_time_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly balances with calendar attributes in the business time zone."""
    p, wh = _pipeline(spark, data_dir, tz=BUSINESS_ZONE), _warehouse(spark, "local")
    etl.run_etl(wh, p)
    hourly = attach(wh.read("hourly_balance"), "hour", **p.hours)
    return hourly.select(
        "building_code", "hour", F.to_date(utc_to_local(F.col("hour"), BUSINESS_ZONE)).alias("local_day"),
        "supply", "return", "consumption", "loss", "day_night", "month", "season", "is_weekend",
    )


def _aliases(p: Pipeline) -> DataFrame:
    """The canonical code of every building spelling, written out because several steps use it."""
    return cut_lineage(reports.building_alias_resolution(reports.building_alias_components(p.staged), p.building_registry))


def district_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily district balances that count each building for its district at that time."""
    p = _pipeline(spark, data_dir)
    return registry.district_history(p.hourly, p.building_registry, _aliases(p))


def balance_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balances of substations, buildings, districts and the whole town in one table."""
    p = _pipeline(spark, data_dir)
    return bal.balance_by_level(p.facts_attr, p.districts)


def incident_meter_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each meter of the building read during an incident and just before it."""
    inputs = _inputs(spark, data_dir)
    p = Pipeline.from_inputs(inputs)
    return incidents.incident_evidence(p.facts_attr, inputs.incident_marks, _aliases(p), OPEN_INCIDENT_END)


def export_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each repeated or corrected export adds and removes; the rows themselves are written to ``changed_rows``."""
    p, wh = _pipeline(spark, data_dir), _warehouse(spark, "revisions")
    pairs = cut_lineage(revisions.versions(loads.profile_files(p.raw, p.listing)))
    changes = cut_lineage(revisions.row_changes(p.raw, pairs))
    wh.overwrite("changed_rows", changes.where("new <> old"))
    return revisions.revision_summary(pairs, changes)


def meter_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which each meter's readings keep their level."""
    return shifts.level_shifts(_pipeline(spark, data_dir).facts_attr)


def night_flow_leak_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each substation's lowest night flow of cold water against the four weeks before."""
    from meterflow.streaming.telemetry import checked_readings, first_readings

    readings = checked_readings(_inputs(spark, data_dir).table("water_meter_readings"))
    return leaks.night_flow(first_readings(readings.where("reason is null")))


def late_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks whose rows have arrived but which aren't listed yet, with their waiting time."""
    inputs = _inputs(spark, data_dir)
    return unlisted_workbooks(inputs.table("sheet_deliveries"), inputs.drop_files)


def dispatcher_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which substations to check each day, and for what, in plain Russian."""
    inputs = _inputs(spark, data_dir)
    facts = cut_lineage(Pipeline.from_inputs(inputs).facts_attr)
    return incidents.recommendations(reports.pump_stop_hours(facts), reports.delta_t_band(facts), reports.cold_hot_mismatch(inputs.table("water_meter_readings")))


# --- learned jobs ---------------------------------------------------------------------

def consumption_forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.forecast_hourly_supply(_pipeline(spark, data_dir).hourly, *FORECAST_HORIZON)


def incident_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    p = Pipeline.from_inputs(inputs)
    return models.incident_risk_scores(p.ml_hourly_by_building, inputs.incident_marks, RISK_SPLIT, OPEN_INCIDENT_END)


def incident_kind_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely kind of every incident from the readings around it, learned from marks confirmed before the split."""
    inputs = _inputs(spark, data_dir)
    p = Pipeline.from_inputs(inputs)
    traces = incidents.incident_traces(p.facts_attr, inputs.incident_marks, _aliases(p), OPEN_INCIDENT_END)
    return incidents.incident_kinds(traces, inputs.incident_marks, RISK_SPLIT)


def refit_on_dispatcher_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether incident marks are told apart better after refitting on newer verdicts; the better model is kept."""
    from meterflow.plans.verdicts import refit_on_verdicts

    inputs = _inputs(spark, data_dir)
    p = Pipeline.from_inputs(inputs)
    traces = incidents.incident_traces(p.facts_attr, inputs.incident_marks, _aliases(p), OPEN_INCIDENT_END)
    return refit_on_verdicts(_warehouse(spark, "verdicts"), inputs.incident_marks, traces, FIRST_VERDICTS_UNTIL, RISK_SPLIT)


def apply_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files so that later uploads correct earlier readings; returns the current facts."""
    from meterflow.plans.corrections import apply_corrections

    facts = apply_corrections(_warehouse(spark, "corrections"), _pipeline(spark, data_dir, order=core.STREAM_ORDER))
    return facts.select("meter_code", "ts", "value", "first_value", "distinct_values", "file_path")


# --- streaming --------------------------------------------------------------------------

def incremental_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterflow.streaming.incremental import incremental_drop_stream as run

    return run(spark, _inputs(spark, data_dir), new_run_dir(spark, "stream"))


def stream_staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterflow.streaming.incremental import stream_staged_readings as run

    return run(spark, _inputs(spark, data_dir), new_run_dir(spark, "staging-stream"))


def stream_meter_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take gateway readings into the telemetry facts as they arrive."""
    from meterflow.streaming.telemetry import stream_meter_telemetry as run

    return run(spark, data_dir, new_run_dir(spark, "telemetry"))


def silent_meter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on gateway meters that have fallen silent."""
    from meterflow.streaming.keyed import silent_meter_alerts as run

    return run(spark, data_dir, new_run_dir(spark, "silence"))


def stream_cold_hot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the cold-water and hot-water readings of each substation and hour as they arrive."""
    from meterflow.streaming.keyed import cold_hot_pairs as run

    return run(spark, data_dir, new_run_dir(spark, "pairs"))


def channel_reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unbroken reporting periods of each gateway meter and the outages between them."""
    from meterflow.streaming.periods import reporting_periods as run

    return run(spark, data_dir, new_run_dir(spark, "periods"))


# --- reference SQL (DuckDB, over the input tables registered as views) -----------

def _sql_role_position(role: str) -> str:
    """SQL for the 1-based column of ``role`` in ``headers`` (NULL if none)."""
    tests = [
        f"nullif(list_position(list_transform(headers, lambda h: coalesce(contains(lower(h), '{k}'), false)), true), 0)"
        for k in parse.ROLE_KEYWORDS[role]
    ]
    return "coalesce(" + ", ".join(tests) + ")"


def _sql_cells() -> str:
    """SQL of the data rows of ``meter_sheets`` with the raw text of each role."""
    cols = ", ".join(f"cells[{_sql_role_position(r)}] AS raw_{r}" for r in parse.ROLES)
    return f"SELECT file_path, row_num, {cols} FROM meter_sheets WHERE row_num IS NOT NULL"


def _sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


RESOLVE_COLUMNS_SQL = (
    "SELECT file_path, "
    + ", ".join(f"{_sql_role_position(r)} AS {r}_col" for r in parse.ROLES)
    + " FROM (SELECT DISTINCT file_path, headers FROM meter_sheets WHERE headers IS NOT NULL)"
)

PARSE_NUMBER_SQL = f"""
WITH c AS ({_sql_cells()}), t AS (SELECT *, replace({_sql_trim('raw_value')}, ',', '.') AS v FROM c)
SELECT file_path, row_num, raw_value AS raw,
       CASE WHEN lower({_sql_trim('raw_value')}) IN ('', 'na', 'n/a', '#n/a', 'null', 'nan') THEN NULL
            WHEN regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(v AS DOUBLE)
       END AS value
FROM t
"""

NORMALIZE_METRIC_SQL = f"""
WITH m AS (SELECT DISTINCT raw_metric FROM ({_sql_cells()})),
     l AS (SELECT raw_metric, lower({_sql_trim('raw_metric')}) AS x FROM m)
SELECT raw_metric,
  CASE WHEN x IS NULL OR x = '' THEN NULL
       WHEN contains(x, 'подач') OR contains(x, 'supply') THEN 'SUPPLY'
       WHEN contains(x, 'обрат') OR contains(x, 'return') THEN 'RETURN'
       WHEN contains(x, 'расход') OR contains(x, 'consumption') OR contains(x, 'за период')
            OR contains(x, 'потреблен') THEN 'CONSUMPTION'
       WHEN contains(x, 't1') OR contains(x, 'т1') THEN 'T1'
       WHEN contains(x, 't2') OR contains(x, 'т2') THEN 'T2'
       WHEN contains(x, 'pump') OR contains(x, 'насос') OR contains(x, 'runtime') THEN 'PUMP_RUNTIME_HOURS'
       ELSE upper(regexp_replace(x, '\\s+', '_', 'g'))
  END AS metric
FROM l
"""


def _sql_unit_case(key: str, raw: str) -> str:
    from meterflow.functions.units import UNIT_ALIASES

    whens = " ".join(
        "WHEN {k} IN ({a}) THEN '{u}'".format(k=key, a=", ".join(f"'{x}'" for x in aliases), u=unit)
        for unit, aliases in UNIT_ALIASES.items()
    )
    return f"CASE {whens} ELSE coalesce({_sql_trim(raw)}, '') END"


NORMALIZE_UNIT_SQL = f"""
WITH u AS (SELECT DISTINCT raw_unit FROM ({_sql_cells()})),
     k AS (SELECT raw_unit, replace(replace(lower({_sql_trim('raw_unit')}), ' ', ''), chr(9), '') AS key FROM u)
SELECT raw_unit, {_sql_unit_case('key', 'raw_unit')} AS unit FROM k
"""

FILL_IDENTITY_SQL = """
WITH f AS (SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM meter_sheets),
     b AS (SELECT *, CASE WHEN contains(lower(name), 'хвс') THEN 'BUILDING_XVS'
                          WHEN contains(lower(name), 'гвс') THEN 'BUILDING_GVS' ELSE 'UNKNOWN' END AS bd FROM f)
SELECT file_path, bd AS building_default, bd || '_ITP' AS itp_default,
       replace(replace(name, '.xlsx', ''), '.xls', '') AS meter_default, 'CONSUMPTION' AS metric_default
FROM b
"""

_ELIGIBLE_SQL = """regexp_full_match(file_path, '/data/raw/[^/]+/[^/]+')
  AND (lower(file_path) LIKE '%.xlsx' OR lower(file_path) LIKE '%.xls' OR lower(file_path) LIKE '%.csv')
  AND NOT starts_with(regexp_extract(file_path, '([^/]*)$', 1), '~$')"""

DISCOVER_FILES_SQL = f"""
SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_name
FROM drop_files WHERE {_ELIGIBLE_SQL}
ORDER BY file_path
"""

GLOB_FILES_SQL = """
WITH f AS (SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM drop_files
           WHERE regexp_full_match(file_path, '/data/raw/[^/]+/[^/]+'))
SELECT file_path, '*.xlsx' AS pattern FROM f WHERE name LIKE '%.xlsx'
UNION ALL SELECT file_path, '*.csv' FROM f WHERE name LIKE '%.csv'
UNION ALL SELECT file_path, 'ведомость*' FROM f WHERE name LIKE 'ведомость%'
"""

FINGERPRINT_FILES_SQL = "SELECT file_path, sha256(content) AS sha256 FROM drop_files WHERE content IS NOT NULL"

DUPLICATE_UPLOAD_FILES_SQL = """
SELECT sha256(content) AS sha256, count(*) AS files, min(file_path) AS first_path, max(file_path) AS last_path
FROM drop_files WHERE content IS NOT NULL AND octet_length(content) > 0
GROUP BY 1 HAVING count(*) >= 2
"""

REGISTRY_DISTRICT_CONFLICTS_SQL = f"""
SELECT unom, count(DISTINCT lower({_sql_trim('district')})) AS districts, count(*) AS records
FROM building_registry WHERE unom IS NOT NULL
GROUP BY unom HAVING count(DISTINCT lower({_sql_trim('district')})) >= 2
"""

_SQL_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?"
_SQL_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_SQL_HAS_OFFSET = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?" + _SQL_OFFSET
_SQL_TIME = r"( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?"
_SQL_YMD = r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}" + _SQL_TIME
_SQL_ABY = "|".join(rf"[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}[0-9]{{4}}" + _SQL_TIME for sep in (r"[.]", "/", "-"))


def _sql_coerce(s: str) -> str:
    """SQL of the accepted timestamp forms of a trimmed text ``s`` (naive results are UTC)."""
    dotted = f"translate({s}, '/-', '..')"
    month_first = f"try_strptime({dotted}, ['%m.%d.%Y %H:%M:%S', '%m.%d.%Y %H:%M', '%m.%d.%Y'])"
    day_first = f"try_strptime({dotted}, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y'])"
    return f"""CASE
      WHEN regexp_full_match({s}, '{_SQL_ISO}') AND regexp_matches({s}, '{_SQL_HAS_OFFSET}')
        THEN try_cast({s} AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
      WHEN regexp_full_match({s}, '{_SQL_ISO}') THEN try_cast({s} AS TIMESTAMP)
      WHEN regexp_full_match({s}, '{_SQL_YMD}') THEN try_strptime({s}, ['%Y/%m/%d %H:%M:%S', '%Y/%m/%d %H:%M', '%Y/%m/%d'])
      WHEN regexp_full_match({s}, '{_SQL_ABY}') THEN coalesce({month_first}, {day_first})
    END"""


COERCE_TIMESTAMP_SQL = f"""
WITH c AS ({_sql_cells()}), t AS (SELECT file_path, row_num, raw_ts, {_sql_trim('raw_ts')} AS s FROM c)
SELECT file_path, row_num, raw_ts AS raw, {_sql_coerce('s')} AS ts FROM t
"""

PARSE_ISO_TIMESTAMP_SQL = f"""
WITH c AS ({_sql_cells()}),
     t AS (SELECT file_path, row_num, {_sql_trim('raw_ts')} AS s FROM c),
     o AS (SELECT *, regexp_matches(s, '{_SQL_HAS_OFFSET}') AS has_off,
                  regexp_extract(s, '{_SQL_OFFSET}', 1) AS off FROM t),
     b AS (SELECT *, CASE WHEN has_off THEN regexp_replace(s, '{_SQL_OFFSET}', '') ELSE s END AS base,
                  replace(off, ':', '') AS digits FROM o),
     p AS (SELECT *, {_sql_coerce('base')} AS wall FROM b)
SELECT file_path, row_num,
       CASE WHEN wall IS NULL THEN NULL ELSE strftime(wall, '%Y-%m-%dT%H:%M:%S') ||
         CASE WHEN has_off AND off <> 'Z'
              THEN substr(digits, 1, 3) || ':' || CASE WHEN length(digits) >= 5 THEN substr(digits, 4, 2) ELSE '00' END
              ELSE '+00:00' END
       END AS iso
FROM p
"""

REFERENCE_SQL = {
    "coerce_timestamp": COERCE_TIMESTAMP_SQL,
    "parse_iso_timestamp": PARSE_ISO_TIMESTAMP_SQL,
    "resolve_columns": RESOLVE_COLUMNS_SQL,
    "parse_number": PARSE_NUMBER_SQL,
    "normalize_metric": NORMALIZE_METRIC_SQL,
    "normalize_unit": NORMALIZE_UNIT_SQL,
    "fill_identity": FILL_IDENTITY_SQL,
    "discover_files": DISCOVER_FILES_SQL,
    "glob_files": GLOB_FILES_SQL,
    "fingerprint_files": FINGERPRINT_FILES_SQL,
    "duplicate_upload_files": DUPLICATE_UPLOAD_FILES_SQL,
    "registry_district_conflicts": REGISTRY_DISTRICT_CONFLICTS_SQL,
}
