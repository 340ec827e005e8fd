"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from meterflow import jobs

TABLES = ("meter_sheets", "drop_files", "building_registry", "incident_marks")
JOBS = {
    "coerce_timestamp": jobs.coerce_timestamp_job,
    "parse_iso_timestamp": jobs.parse_iso_timestamp_job,
    "resolve_columns": jobs.resolve_columns,
    "parse_number": jobs.parse_number_job,
    "normalize_metric": jobs.normalize_metric_job,
    "normalize_unit": jobs.normalize_unit_job,
    "fill_identity": jobs.fill_identity,
    "discover_files": jobs.discover_files,
    "glob_files": jobs.glob_files,
    "fingerprint_files": jobs.fingerprint_files,
    "duplicate_upload_files": jobs.duplicate_upload_files,
    "registry_district_conflicts": jobs.registry_district_conflicts,
}


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    expected = sorted((tuple(norm(v) for v in r) for r in con.execute(jobs.REFERENCE_SQL[name]).fetchall()), key=key)
    got = sorted((tuple(norm(v) for v in r) for r in JOBS[name](spark, data_dir).collect()), key=key)
    assert got == expected
