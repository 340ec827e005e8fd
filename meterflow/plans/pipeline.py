"""The batch pipeline as one lazy plan per output.

``Pipeline`` wires the operators from the raw inputs (decoded sheet rows, the
drop listing with CSV bytes, the building register) to staged readings, the
core model, balances and feature views. Each attribute is a DataFrame built
once per pipeline object; nothing runs until an output is read or written.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import balances as bal
from meterflow.operators import core, features, loads, parse
from meterflow.operators.registry import building_district_map
from meterflow.session import cut_lineage, table_path, use_utc
from meterflow.sources.drop import DEFAULT_DROP_ROOT
from meterflow.sources.sheets import raw_rows


class Inputs:
    """Raw input tables read from one folder of Parquet files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = use_utc(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, name))

    @cached_property
    def meter_sheets(self) -> DataFrame:
        return self.table("meter_sheets")

    @cached_property
    def drop_files(self) -> DataFrame:
        return self.table("drop_files")

    @cached_property
    def building_registry(self) -> DataFrame:
        return self.table("building_registry")

    @cached_property
    def incident_marks(self) -> DataFrame:
        return self.table("incident_marks")


class Pipeline:
    """Lazy DataFrames of every pipeline stage over one set of inputs.

    ``file_filter`` optionally restricts the drop listing (for example to a
    range of day folders); it is a Column predicate on ``file_path``. ``tz``
    is the business time zone: naive reading times are wall times there and
    hour / day buckets and calendar attributes follow it (default UTC).
    ``meter_key`` is ``"code"`` (a meter is its code) or ``"itp_code_metric"``
    (a meter is its substation, code and metric). ``day_start`` and ``day_end``
    are the hours between which the calendar says day. ``source_headers`` names
    the headers of roles that keywords misread (see ``parse.role_cells``), and
    ``day_first`` reads dates with dots day first.
    """

    def __init__(
        self,
        meter_sheets: DataFrame,
        drop_files: DataFrame,
        building_registry: DataFrame | None = None,
        root: str = DEFAULT_DROP_ROOT,
        file_filter=None,
        order=core.BATCH_ORDER,
        on_invalid: str = "quarantine",
        materialize: bool = True,
        tz: str = "UTC",
        meter_key: str = "code",
        day_start: int = 7,
        day_end: int = 22,
        source_headers: dict | None = None,
        day_first: bool = False,
    ):
        if file_filter is not None:
            meter_sheets = meter_sheets.where(file_filter)
            drop_files = drop_files.where(file_filter)
        self.meter_sheets = meter_sheets
        self.drop_files = drop_files
        self.building_registry = building_registry
        self.root = root
        self.order = order
        self.on_invalid = on_invalid
        self.materialize = materialize
        self.tz = tz
        self.meter_key = meter_key
        self.source_headers = source_headers
        self.day_first = day_first
        self.hours = {"day_start": day_start, "day_end": day_end, "tz": tz}

    @classmethod
    def from_inputs(cls, inputs: Inputs, **kw) -> "Pipeline":
        return cls(inputs.meter_sheets, inputs.drop_files, inputs.building_registry, **kw)

    def restricted_to(self, listing: DataFrame) -> "Pipeline":
        """This pipeline over the files of ``listing`` (rows of :attr:`listing`) only."""
        only = copy(self)
        only.__dict__ = {k: v for k, v in vars(self).items() if not isinstance(getattr(type(self), k, None), cached_property)}
        only.listing = cut_lineage(listing)
        files = only.listing.select("file_path")
        only.meter_sheets = self.meter_sheets.join(files, "file_path", "left_semi")
        only.drop_files = self.drop_files.join(files, "file_path", "left_semi")
        return only

    # sources and registry
    @cached_property
    def raw(self) -> DataFrame:
        return raw_rows(self.meter_sheets, self.drop_files, self.root, materialize_csv=self.materialize)

    @cached_property
    def listing(self) -> DataFrame:
        """Eligible files with load ids; one row per file and no bytes, written once so
        the file bytes are hashed once however many stages use the listing."""
        listing = loads.eligible_listing(self.drop_files, self.root)
        if self.materialize and not listing.isStreaming:
            listing = cut_lineage(listing)
        return listing

    @cached_property
    def registry(self) -> DataFrame:
        return loads.build_registry(self.raw, self.listing)

    # staging
    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed readings of every load, before gating (plus ``file_path``, ``modified_at``)."""
        return parse.parse_readings(self.raw, self.listing, self.tz, self.source_headers, self.day_first)

    @cached_property
    def gated(self) -> DataFrame:
        """Parsed readings with quality flags, materialized once.

        Every later stage (dimensions, facts, checks) reads these rows, so they
        are written once as Parquet in the shared folder instead of being
        re-parsed per branch; the written rows also survive executor loss.
        """
        gated = parse.gate_staged(self.parsed, self.on_invalid)
        return cut_lineage(gated) if self.materialize else gated

    @cached_property
    def staged(self) -> DataFrame:
        """Rows ready to load: quality ok, load defaults applied."""
        return parse.apply_load_defaults(self.gated.where(F.col("quality") == "ok"))

    @cached_property
    def enriched(self) -> DataFrame:
        return parse.enrich_time(self.gated)

    # core model
    @cached_property
    def districts(self) -> DataFrame | None:
        if self.building_registry is None:
            return None
        return building_district_map(self.building_registry)

    @cached_property
    def buildings(self) -> DataFrame:
        return core.upsert_buildings(self.staged, None, self.districts)

    @cached_property
    def itp(self) -> DataFrame:
        return core.upsert_itp(self.staged, None, self.order)

    @cached_property
    def meters(self) -> DataFrame:
        return core.upsert_meters(self.staged, None, self.order, self.meter_key)

    @cached_property
    def facts(self) -> DataFrame:
        return core.append_new_measurements(None, self.staged, self.order, self.meter_key)

    @cached_property
    def facts_attr(self) -> DataFrame:
        return core.facts_with_attributes(self.facts, self.meters, self.itp)

    # published views
    @cached_property
    def flat(self) -> DataFrame:
        return bal.measurements_flat(self.facts_attr)

    @cached_property
    def hourly(self) -> DataFrame:
        return bal.hourly_balance(self.flat, self.tz)

    @cached_property
    def daily(self) -> DataFrame:
        return bal.daily_balance(self.flat, self.tz)

    @cached_property
    def calendar(self) -> DataFrame:
        return features.time_attributes(self.hourly, "hour", **self.hours)

    @cached_property
    def ml_daily_by_building(self) -> DataFrame:
        return features.ml_by_building(self.daily, "day", **self.hours)

    @cached_property
    def ml_hourly_by_building(self) -> DataFrame:
        return features.ml_by_building(self.hourly, "hour", **self.hours)

    @cached_property
    def ml_hourly_by_district(self) -> DataFrame:
        return features.ml_hourly_by_district(self.hourly, self.buildings)
