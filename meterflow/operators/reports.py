"""Operational reports over staged readings, facts and balances.

Each report is a grouped aggregation or a partitioned window; none collects a
group into one task. Per-building windows are bounded by the building's hours
in the covered span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.functions.codes import normalize_entity_code, normalize_metric
from meterflow.functions.units import canonicalize_metric_unit, normalize_unit
from meterflow.operators.balances import BALANCE_METRICS, daily_from_hourly
from meterflow.operators.components import connected_components
from meterflow.operators.core import BATCH_ORDER
from meterflow.operators.features import calendar_attributes
from meterflow.operators.parse import with_role_positions
from meterflow.session import cut_lineage
from meterflow.sources.drop import DEFAULT_DROP_ROOT, folder_day

# Physical bounds of the live metrics (inclusive): temperatures, and metrics
# that cannot be negative.
LIVE_TEMPERATURE_RANGE = (-20.0, 150.0)
LIVE_NONNEGATIVE = ("SUPPLY", "RETURN", "CONSUMPTION", "PUMP_RUNTIME_HOURS")


def header_layout_census(raw: DataFrame) -> DataFrame:
    """Files and data rows per distinct header row, with the header each role resolves to.

    Two-level aggregation (per file, then per layout) keeps a popular layout
    from needing a distinct count in one task; roles are resolved once per layout.
    """
    per_file = (
        raw.where(F.col("headers").isNotNull())
        .groupBy("headers", "file_path")
        .agg(F.count("row_num").alias("n"))
    )
    layouts = per_file.groupBy("headers").agg(
        F.count("*").alias("files"), F.sum("n").cast("long").alias("data_rows")
    )
    resolved = with_role_positions(layouts)
    return resolved.select(
        "headers",
        "files",
        "data_rows",
        *(F.try_element_at("headers", F.col(f"{r}_col")).alias(f"{r}_header") for r in ("ts", "building", "meter", "value", "unit")),
    )


def parse_failure_report(gated: DataFrame) -> DataFrame:
    """Per source file with data rows: rows, NULL-timestamp and NULL-value rows, bad share."""
    reason = F.coalesce(F.col("reason"), F.lit(""))
    return (
        gated.groupBy("file_path")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(reason.contains("null_ts")).alias("null_ts"),
            F.count_if(reason.contains("null_value")).alias("null_value"),
            F.count_if(F.col("quality") == "bad").alias("bad_rows"),
        )
        .withColumn("bad_share", F.col("bad_rows") / F.col("rows"))
    )


def duplicate_reading_conflicts(staged: DataFrame, order=BATCH_ORDER) -> DataFrame:
    """Meter-hours read more than once: count, distinct values, kept (first) value and file, range."""
    first = F.min(F.struct(*[F.col(c) for c in order], F.col("value"), F.col("file_path").alias("kept_file"))).alias("f")
    return (
        staged.groupBy("meter_code", "ts")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("value").alias("distinct_values"),
            first,
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("rows") >= 2)
        .select(
            "meter_code", "ts", "rows", "distinct_values", F.col("f.value").alias("kept_value"),
            "min_value", "max_value", F.col("f.kept_file").alias("kept_file"),
        )
    )


def meter_attribute_conflicts(staged: DataFrame, order=BATCH_ORDER) -> DataFrame:
    """Meters whose rows name more than one ITP, metric or unit, with the first
    row's values (which loading keeps) and how many rows differ from them."""
    identity = ("itp_code", "metric", "unit")
    variants = staged.groupBy("meter_code", *identity).agg(F.count("*").alias("n"), F.min(F.struct(*order)).alias("first_at"))
    return (
        variants.groupBy("meter_code")
        .agg(
            F.min(F.struct("first_at", *identity, "n")).alias("first"),
            F.count_distinct("itp_code").alias("itps"),
            F.count_distinct("metric").alias("metrics"),
            F.count_distinct("unit").alias("units"),
            F.sum("n").alias("rows"),
        )
        .where((F.col("itps") > 1) | (F.col("metrics") > 1) | (F.col("units") > 1))
        .select(
            "meter_code", F.col("first.itp_code").alias("first_itp"), F.col("first.metric").alias("first_metric"),
            F.col("first.unit").alias("first_unit"), "itps", "metrics", "units", "rows", (F.col("rows") - F.col("first.n")).alias("other_rows"),
        )
    )


def late_file_days(staged: DataFrame, root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Per file in a day folder: reading days touched, earliest / latest day and
    how many days after the earliest reading the folder is dated."""
    day = F.to_date("ts")
    return (
        staged.where(F.col("ts").isNotNull())
        .withColumn("folder_day", folder_day(F.col("file_path"), root))
        .where(F.col("folder_day").isNotNull())
        .groupBy("file_path", "folder_day")
        .agg(
            F.count_distinct(day).alias("days_touched"),
            F.min(day).alias("earliest_day"),
            F.max(day).alias("latest_day"),
        )
        .withColumn("lag_days", F.datediff("folder_day", "earliest_day"))
    )


def unit_spelling_report(cells: DataFrame) -> DataFrame:
    """Rows per raw unit spelling (NULL its own row) with its canonical unit."""
    return cells.groupBy("raw_unit").agg(F.count("*").alias("rows")).withColumn("unit", normalize_unit(F.col("raw_unit")))


def metric_label_map(cells: DataFrame) -> DataFrame:
    """Rows per raw metric label with its live metric and helper-vocabulary metric."""
    counted = cells.groupBy("raw_metric").agg(F.count("*").alias("rows"))
    return counted.select(
        "raw_metric",
        "rows",
        normalize_metric(F.col("raw_metric")).alias("metric"),
        canonicalize_metric_unit(F.col("raw_metric"), F.lit(None).cast("string"))["metric"].alias("helper_metric"),
    )


def meter_reporting_gaps(facts: DataFrame) -> DataFrame:
    """Per meter: first / last fact, span in whole hours (+1), hours with a fact and hours missing."""
    span = (F.unix_timestamp(F.max("ts")) - F.unix_timestamp(F.min("ts"))).cast("long")
    return (
        facts.groupBy("meter_code")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            (F.floor(span / 3600) + 1).cast("long").alias("span_hours"),
            F.count_distinct(F.date_trunc("hour", "ts")).alias("hours_reported"),
        )
        .withColumn("missing_hours", F.col("span_hours") - F.col("hours_reported"))
    )


def meter_last_reading(facts_attr: DataFrame) -> DataFrame:
    """Latest fact of every meter with its building and the meter's fact count."""
    return facts_attr.groupBy("meter_code").agg(
        F.max("building_code").alias("building_code"),
        F.max("ts").alias("last_ts"),
        F.max_by("value", "ts").alias("last_value"),
        F.count("*").alias("facts"),
    ).select("meter_code", "building_code", "last_ts", "last_value", "facts")


def implausible_readings(staged: DataFrame) -> DataFrame:
    """Staged readings outside physical bounds for their live metric (NaN counts as outside)."""
    lo, hi = LIVE_TEMPERATURE_RANGE
    v, m = F.col("value"), F.col("metric")
    rule = (
        F.when(m.isin("T1", "T2") & (~v.between(lo, hi) | F.isnan(v)), F.lit("temperature"))
        .when(m.isin(*LIVE_NONNEGATIVE) & ((v < 0) | F.isnan(v)), F.lit("negative"))
    )
    return staged.select(
        "load_id", "row_num", "building_code", "meter_code", "metric", "ts", "value", rule.alias("rule")
    ).where(F.col("rule").isNotNull())


def delta_t_band(facts_attr: DataFrame, low: float = 17.0, high: float = 23.0) -> DataFrame:
    """Per substation and hour: mean supply (T1) and return (T2) temperature and
    whether their difference lies in the [low, high] band."""
    m, v = F.col("metric"), F.col("value")
    return (
        facts_attr.where(m.isin("T1", "T2"))
        .groupBy("itp_code", F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.avg(F.when(m == "T1", v)).alias("t1"), F.avg(F.when(m == "T2", v)).alias("t2"))
        .where(F.col("t1").isNotNull() & F.col("t2").isNotNull())
        .withColumn("delta_t", F.col("t1") - F.col("t2"))
        .withColumn("in_band", F.col("delta_t").between(low, high))
    )


def hourly_daily_rollup_check(hourly: DataFrame, daily: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Building-days where the hourly balance does not add up to the daily one
    (relative difference above ``rel_tol`` in any balance, or one side missing)."""
    h = daily_from_hourly(hourly).select("building_code", "day", *(F.col(c).alias(f"h_{c}") for c in BALANCE_METRICS))
    d = daily.select("building_code", "day", *(F.col(c).alias(f"d_{c}") for c in BALANCE_METRICS))
    j = d.join(h, ["building_code", "day"], "full_outer")

    def differs(c: str):
        a, b = F.col(f"d_{c}"), F.col(f"h_{c}")
        scale = F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))
        return F.abs(a - b) / scale > rel_tol

    missing = F.col("d_supply").isNull() | F.col("h_supply").isNull()
    bad = missing | differs("supply") | differs("return") | differs("consumption")
    return j.where(bad).select(
        "building_code", "day", F.col("d_supply").alias("daily_supply"), F.col("h_supply").alias("hourly_supply")
    )


def top_loss_buildings_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day the ``k`` buildings with the largest loss (ties by code)."""
    w = Window.partitionBy("day").orderBy(F.col("loss").desc(), F.col("building_code").asc())
    return (
        daily.select("day", "building_code", "loss")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "building_code", "loss")
    )


def loss_anomaly_flags(hourly: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Building-hours whose loss is a robust outlier: |loss - median| / (1.4826 MAD) > threshold.

    Medians are exact (mean of the two middle values for even counts).
    Buildings with MAD 0 are skipped.
    """
    med = hourly.groupBy("building_code").agg(F.percentile("loss", 0.5).alias("median_loss"))
    dev = hourly.join(med, "building_code").withColumn("_dev", F.abs(F.col("loss") - F.col("median_loss")))
    mad = dev.groupBy("building_code").agg(F.percentile("_dev", 0.5).alias("mad"))
    return (
        dev.join(mad, "building_code")
        .where(F.col("mad") > 0)
        .withColumn("score", F.col("_dev") / (F.lit(1.4826) * F.col("mad")))
        .where(F.col("score") > threshold)
        .select("building_code", "hour", "loss", "median_loss", "mad", "score")
    )


def day_night_split(hourly: DataFrame, day_start: int = 7, day_end: int = 22) -> DataFrame:
    """Daily supply and consumption split into day hours and night hours."""
    dn = calendar_attributes("hour", day_start, day_end)[0]
    is_day = dn == "day"

    def part(col: str, cond):
        return F.sum(F.when(cond, F.col(col)).otherwise(F.lit(0.0)))

    return hourly.groupBy("building_code", F.date_trunc("day", "hour").alias("day")).agg(
        part("supply", is_day).alias("day_supply"),
        part("supply", ~is_day).alias("night_supply"),
        part("consumption", is_day).alias("day_consumption"),
        part("consumption", ~is_day).alias("night_consumption"),
    )


def hourly_profile_by_daytype(hourly: DataFrame) -> DataFrame:
    """Mean hourly supply and loss per building, hour of day and weekday vs weekend."""
    return hourly.groupBy(
        "building_code",
        F.hour("hour").alias("hour_of_day"),
        (F.weekday("hour") >= 5).alias("is_weekend"),
    ).agg(F.count("*").alias("hours"), F.avg("supply").alias("avg_supply"), F.avg("loss").alias("avg_loss"))


def approx_meters_reporting(facts_attr: DataFrame, buildings: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct meters with facts per district and day.

    A sketch of 2^``precision`` registers is within about 1 %. It lists the hashes of
    small groups, whose counts are exact.
    """
    b = buildings.select(F.col("external_code").alias("building_code"), "district_id")
    return (
        facts_attr.join(b, "building_code", "left")
        .groupBy("district_id", F.date_trunc("day", "ts").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("meter_code", precision)).alias("meters_approx"))
    )


def approx_value_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of values per metric (rank error <= n / accuracy)."""
    v = F.col("value")
    q = F.percentile_approx(v, [0.01, 0.5, 0.99], accuracy)
    return (
        staged.where(v.isNotNull() & ~F.isnan(v))
        .groupBy("metric")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("metric", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))
    )


def building_alias_components(staged: DataFrame) -> DataFrame:
    """Connected components of building codes linked by shared substations.

    Each substation links its buildings to the first of them, so a substation
    with many spellings adds few links. Chains of any length are followed to
    their end.
    """
    pairs = cut_lineage(staged.select("building_code", "itp_code").distinct())
    first = pairs.groupBy("itp_code").agg(F.min("building_code").alias("a"))
    linked = connected_components(pairs.join(first, "itp_code").select("a", F.col("building_code").alias("b")))
    buildings = pairs.select("building_code").distinct().join(linked.withColumnRenamed("node", "building_code"), "building_code", "left")
    named = cut_lineage(buildings.select("building_code", F.coalesce("component", "building_code").alias("component")))
    return named.join(named.groupBy("component").agg(F.count("*").alias("component_size")), "component").select("building_code", "component", "component_size")


def cold_hot_mismatch(readings: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Substation days where the cold-water inlet and the building's hot-water meter disagree
    by more than ``threshold`` of the larger volume: ``itp_code, day, hours, cold_m3, hot_m3, rel_diff``.

    Only hours that both meters reported are summed; ``hours`` says how many a day has,
    since few say less. Missing and negative volumes don't count; of repeated messages for an
    hour, the last received does.
    """
    channel = F.lower(F.trim("channel"))
    hourly = (
        readings.where((F.col("volume_m3") >= 0) & ~F.isnan("volume_m3"))
        .groupBy(normalize_entity_code(F.col("itp_label")).alias("itp_code"), F.date_trunc("hour", "read_at").alias("hour"))
        .agg(*(F.max(F.when(channel == name, F.struct("received_at", "reading_id", "volume_m3")))["volume_m3"].alias(side) for side, name in (("cold", "хвс итп"), ("hot", "одпу гвс"))))
        .where(F.col("cold").isNotNull() & F.col("hot").isNotNull())
    )
    daily = hourly.groupBy("itp_code", F.date_trunc("day", "hour").alias("day")).agg(
        F.count("*").alias("hours"), F.sum("cold").alias("cold_m3"), F.sum("hot").alias("hot_m3")
    )
    larger = F.greatest("cold_m3", "hot_m3")
    difference = F.when(larger > 0, F.abs(F.col("cold_m3") - F.col("hot_m3")) / larger).otherwise(0.0)
    return daily.withColumn("rel_diff", difference).where(F.col("rel_diff") > threshold)


def pump_stop_hours(facts_attr: DataFrame, running: float = 0.5) -> DataFrame:
    """Hours in which a pump's runtime counter rises by less than ``running`` while its substation's supply flows:
    ``itp_code, meter_code, hour, counter, rise, supply``.

    The rise is measured against the hour before; without a reading there, or with a
    falling counter, nothing is said about the hour.
    """
    facts = facts_attr.withColumn("hour", F.date_trunc("hour", "ts"))
    counters = facts.where(F.col("metric") == "PUMP_RUNTIME_HOURS").groupBy("itp_code", "meter_code", "hour").agg(F.max_by("value", "ts").alias("counter"))
    before = Window.partitionBy("meter_code").orderBy("hour")
    rises = counters.withColumn("rise", F.when(F.lag("hour").over(before) == F.col("hour") - F.expr("INTERVAL 1 HOUR"), F.col("counter") - F.lag("counter").over(before)))
    supply = facts.where(F.col("metric") == "SUPPLY").groupBy("itp_code", "hour").agg(F.sum("value").alias("supply"))
    still = rises.where((F.col("rise") >= 0) & (F.col("rise") < running))
    return still.join(supply.where("supply > 0"), ["itp_code", "hour"]).select("itp_code", "meter_code", "hour", "counter", "rise", "supply")


def building_alias_resolution(components: DataFrame, registry: DataFrame) -> DataFrame:
    """One canonical code for all spellings of a building: ``building_code, canonical_code, record_id, unom``.

    It is the code of the latest register record that names any of the spellings, else
    the component's smallest code.
    """
    records = registry.select(normalize_entity_code(F.col("building_label")).alias("building_code"), "valid_from", "record_id", "unom")
    latest = F.max(F.struct("valid_from", "record_id", F.col("building_code").alias("code"), "unom")).alias("latest")
    named = components.join(records, "building_code").groupBy("component").agg(latest)
    return components.join(named, "component", "left").select(
        "building_code", F.coalesce("latest.code", "component").alias("canonical_code"), "latest.record_id", "latest.unom"
    )


COUNTER_METRICS = ("PUMP_RUNTIME_HOURS",)


def counter_resets(facts_attr: DataFrame, metrics=COUNTER_METRICS, max_share: float = 0.5) -> DataFrame:
    """Facts at which a cumulative counter starts again from a lower level:
    ``meter_code, building_code, prev_ts, ts, prev_value, value, drop``.

    The value must fall below ``max_share`` of both readings before it, and the next
    reading must go on from there. A single spike or dip is no reset. The window is
    partitioned by meter, whose rows are bounded by its hours in the covered span.
    """
    w = Window.partitionBy("meter_code").orderBy("ts")
    counters = facts_attr.where(F.col("metric").isin(*metrics) & (F.col("value") >= 0)).select("meter_code", "building_code", "ts", "value")
    around = counters.select(
        "*", F.lag("ts").over(w).alias("prev_ts"), F.lag("value").over(w).alias("prev_value"),
        F.lag("value", 2).over(w).alias("_earlier"), F.lead("value").over(w).alias("_next"),
    )
    level = max_share * F.least("prev_value", F.coalesce("_earlier", "prev_value"))
    return (
        around.where((F.col("value") < level) & (F.col("_next") >= F.col("value")) & (F.col("_next") < level))
        .withColumn("drop", F.col("prev_value") - F.col("value"))
        .select("meter_code", "building_code", "prev_ts", "ts", "prev_value", "value", "drop")
    )


def incident_impact(hourly: DataFrame, marks: DataFrame, aliases: DataFrame, open_end: str) -> DataFrame:
    """What each confirmed incident cost beyond the building's normal loss:
    ``mark_id, building_code, kind, hours, loss, normal_loss, excess_loss``.

    Marks that differ only in their id and entry time are one incident. All spellings
    of a building count as one (``aliases`` from :func:`building_alias_resolution`).
    An hour belongs to an incident that overlaps it; open incidents last until
    ``open_end``. The normal loss is the median over the building's other hours.
    """
    canonical = aliases.select("building_code", "canonical_code")

    def resolved(df: DataFrame) -> DataFrame:
        return df.join(canonical, "building_code", "left").withColumn("building_code", F.coalesce("canonical_code", "building_code")).drop("canonical_code")

    content = [c for c in marks.columns if c not in ("mark_id", "marked_at")]
    incidents = marks.where("confirmed").groupBy(*content).agg(F.min("mark_id").alias("mark_id")).select(
        "mark_id", normalize_entity_code(F.col("building_label")).alias("building_code"), F.lower(F.trim("kind")).alias("kind"),
        "started_at", F.coalesce("ended_at", F.to_timestamp(F.lit(open_end))).alias("ended_at"),
    )
    incidents = cut_lineage(resolved(incidents))
    losses = cut_lineage(resolved(hourly).groupBy("building_code", "hour").agg(F.sum("loss").alias("loss")))

    last_hour = F.date_trunc("hour", F.col("ended_at") - F.expr("INTERVAL 1 MICROSECOND"))
    covered = incidents.where("started_at < ended_at").select(
        "mark_id", "building_code", F.explode(F.sequence(F.date_trunc("hour", "started_at"), last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    cost = losses.join(covered, ["building_code", "hour"]).groupBy("mark_id").agg(F.count("*").alias("hours"), F.sum("loss").alias("loss"))
    normal = losses.join(covered, ["building_code", "hour"], "left_anti").groupBy("building_code").agg(F.percentile("loss", 0.5).alias("normal_loss"))
    return (
        incidents.join(cost, "mark_id", "left").join(normal, "building_code", "left")
        .withColumn("hours", F.coalesce("hours", F.lit(0)))
        .withColumn("excess_loss", F.col("loss") - F.col("hours") * F.col("normal_loss"))
        .select("mark_id", "building_code", "kind", "hours", "loss", "normal_loss", "excess_loss")
    )
