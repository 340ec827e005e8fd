"""The batch ETL as persisted steps: ingest, parse, enrich, load, publish.

Each step reads what the previous one wrote, so any step can be retried
alone: registration and core loading append only rows that are not stored
yet, parsing and enrichment replace whole loads, and publishing rebuilds the
balances from the facts. A load is marked done after the last step, so a run
that stops anywhere is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators import balances as bal
from meterflow.operators import core, features, loads, parse, quality
from meterflow.plans.pipeline import Pipeline
from meterflow.plans.warehouse import Warehouse
from meterflow.session import cut_lineage


def ingest(wh: Warehouse, pipe: Pipeline) -> DataFrame:
    """Register every eligible file not registered yet; returns the new registry rows."""
    new = cut_lineage(loads.register_loads(pipe.registry, wh.read("load_registry")))
    wh.append("load_registry", new)
    return new


def _staged_rows(pipe: Pipeline, load_ids: DataFrame) -> DataFrame:
    # Mostly all files are wanted; then the rows needn't be matched with the ids.
    every = pipe.listing.join(load_ids, "load_id", "left_anti").isEmpty()
    gated = pipe.gated if every else loads.select_loads(pipe.gated, load_ids)
    return gated.select(*parse.STAGED_COLUMNS, "quality", "reason", F.current_timestamp().alias("inserted_at"))


def parse_normalize_loads(wh: Warehouse, pipe: Pipeline, load_ids: DataFrame | None = None) -> DataFrame:
    """Parse the given loads (default: all registered) into the staged table,
    replacing their rows; quarantined rows are also kept in ``quarantine``."""
    if load_ids is None:
        load_ids = wh.read("load_registry").select("load_id")
    else:
        load_ids = load_ids.join(wh.read("load_registry").select("load_id"), "load_id", "left_semi")
    load_ids = cut_lineage(load_ids.select("load_id").distinct())
    rows = _staged_rows(pipe, load_ids)
    wh.replace_loads("staged", rows, load_ids)
    wh.replace_loads("quarantine", rows.where(F.col("quality") == "bad"), load_ids)
    return load_ids


def enrich_time_features(wh: Warehouse, pipe: Pipeline, load_ids: DataFrame) -> None:
    """Replace the enriched rows of the given loads."""
    staged = wh.read_loads("staged", load_ids)
    wh.replace_loads("enriched", parse.enrich_time(staged), load_ids)


def staged_for_loading(wh: Warehouse, load_ids: DataFrame | None = None) -> DataFrame:
    """Staged rows of the given loads (default: all) with quality ok and load defaults, tagged with the arrival order."""
    reg = wh.read("load_registry").select("load_id", "file_path", "modified_at")
    rows = wh.read("staged") if load_ids is None else wh.read_loads("staged", load_ids)
    ok = rows.where(F.col("quality") == "ok")
    withdrawn = wh.read("loads_withdrawn")
    if withdrawn is not None:
        ok = ok.join(withdrawn, "load_id", "left_anti")
    return parse.apply_load_defaults(ok.join(reg, "load_id"))


def load_core_model(wh: Warehouse, pipe: Pipeline, order=core.BATCH_ORDER, load_ids: DataFrame | None = None) -> DataFrame:
    """Append unseen buildings, substations, meters and first-arrival facts of the given
    loads (default: all staged ones); returns new facts."""
    staged = cut_lineage(staged_for_loading(wh, load_ids))
    load_dimensions(wh, pipe, staged, order)
    stored = wh.read_days("measurements", staged.select(F.to_date("ts")))
    f = cut_lineage(core.append_new_measurements(stored, staged, order, pipe.meter_key))
    wh.append("measurements", f.hint("rebalance", "day"), ("day",))
    return f


def load_dimensions(wh: Warehouse, pipe: Pipeline, staged: DataFrame, order=core.BATCH_ORDER) -> None:
    """Append buildings, substations and meters of staged rows that are not stored yet."""
    b = cut_lineage(core.upsert_buildings(staged, wh.read("buildings"), pipe.districts))
    wh.append("buildings", b)
    i = cut_lineage(core.upsert_itp(staged, wh.read("itp"), order))
    wh.append("itp", i)
    m = cut_lineage(core.upsert_meters(staged, wh.read("meters"), order, pipe.meter_key))
    wh.append("meters", m)


def core_facts_with_attributes(wh: Warehouse) -> DataFrame:
    return core.facts_with_attributes(wh.read("measurements"), wh.read("meters"), wh.read("itp"))


def publish(wh: Warehouse, tz: str = "UTC") -> DataFrame:
    """Rebuild the flat view and both balances from the core model; returns the daily balance.

    The daily balance is rolled up from the hourly one, so the facts are
    scanned once per publish.
    """
    wh.overwrite("measurements_flat", bal.measurements_flat(core_facts_with_attributes(wh)))
    wh.overwrite("hourly_balance", bal.hourly_balance(wh.read("measurements_flat"), tz))
    wh.overwrite("daily_balance", bal.daily_from_hourly(wh.read("hourly_balance"), tz))
    return wh.read("daily_balance")


def pending(wh: Warehouse, pipe: Pipeline) -> Pipeline:
    """The pipeline over the files whose loads are not done yet; other files are not decoded."""
    done = wh.read("loads_done")
    return pipe if done is None else pipe.restricted_to(pipe.listing.join(done.select("load_id"), "load_id", "left_anti"))


def load_pending(wh: Warehouse, pipe: Pipeline, order=core.BATCH_ORDER) -> DataFrame:
    """Ingest, parse, enrich and load the files of a ``pending`` pipeline; returns their load ids."""
    ingest(wh, pipe)
    ids = parse_normalize_loads(wh, pipe, pipe.listing.select("load_id"))
    enrich_time_features(wh, pipe, ids)
    load_core_model(wh, pipe, order, ids)
    return ids


def run_etl(wh: Warehouse, pipe: Pipeline) -> DataFrame:
    """Ingest, parse with quarantine, enrich, load and publish; returns the daily balance.

    Only files that no earlier run finished are decoded. A second run over
    unchanged files adds nothing, and a run after a stop finishes what is left.
    """
    ids = load_pending(wh, pending(wh, pipe), pipe.order)
    daily = publish(wh, pipe.tz)
    wh.append("loads_done", ids)
    return daily


def set_withdrawn(wh: Warehouse, pipe: Pipeline, load_ids: DataFrame) -> DataFrame:
    """Make ``load_ids`` the withdrawn loads and rebuild the core model and balances without them.

    The result is as if they had never arrived. Their registry and staged rows stay,
    so a later call with fewer ids restores the others. Unknown ids change nothing.
    """
    wh.overwrite("loads_withdrawn", cut_lineage(load_ids.select("load_id").distinct()))
    rebuild_core(wh, pipe, pipe.order)
    return publish(wh, pipe.tz)


def rebuild_core(wh: Warehouse, pipe: Pipeline, order) -> None:
    """Build the core tables anew from all staged rows, as if they had arrived in ``order``."""
    staged = cut_lineage(staged_for_loading(wh))
    wh.overwrite("buildings", core.upsert_buildings(staged, None, pipe.districts))
    wh.overwrite("itp", core.upsert_itp(staged, None, order))
    wh.overwrite("meters", core.upsert_meters(staged, None, order, pipe.meter_key))
    facts = core.append_new_measurements(None, staged, order, pipe.meter_key)
    wh.overwrite("measurements", facts.hint("rebalance", "day"), ("day",))


def refresh_feature_views(wh: Warehouse, tz: str = "UTC", day_start: int = 7, day_end: int = 22) -> DataFrame:
    """Rebuild the calendar and the three feature views; returns the hourly district view."""
    hourly = wh.read("hourly_balance")
    hours = {"day_start": day_start, "day_end": day_end, "tz": tz}
    wh.overwrite("time_attributes", features.time_attributes(hourly, "hour", **hours))
    wh.overwrite("ml_daily_by_building", features.ml_by_building(wh.read("daily_balance"), "day", **hours))
    wh.overwrite("ml_hourly_by_building", features.ml_by_building(hourly, "hour", **hours))
    wh.overwrite("ml_hourly_by_district", features.ml_hourly_by_district(hourly, wh.read("buildings")))
    return wh.read("ml_hourly_by_district").orderBy(F.col("ts").asc(), F.col("district_id").asc_nulls_last())


def quality_checkpoint(wh: Warehouse) -> DataFrame:
    """Run the staged suite per load; append results and offending samples to the quality store."""
    staged = wh.read("staged")
    run_at = F.current_timestamp()
    report = cut_lineage(quality.staged_suite(staged).withColumn("run_at", run_at))
    wh.append("quality_results", report)
    wh.append("quality_samples", quality.offending_samples(staged).withColumn("run_at", run_at))
    return report.drop("run_at")


def restore_loads(wh: Warehouse, pipe: Pipeline, load_ids: DataFrame) -> DataFrame:
    """Bring withdrawn loads back; returns the facts that this adds or changes (see :func:`core.fact_changes`).

    Ids that are unknown or not withdrawn change nothing.
    """
    before = cut_lineage(core_facts_with_attributes(wh))
    withdrawn = wh.read("loads_withdrawn")
    if withdrawn is not None:
        set_withdrawn(wh, pipe, withdrawn.join(load_ids, "load_id", "left_anti"))
    return core.fact_changes(before, core_facts_with_attributes(wh))
