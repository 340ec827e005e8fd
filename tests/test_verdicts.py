"""Models of dispatchers' verdicts on small made-up marks."""

import datetime as dt
import tempfile

from meterflow.plans import verdicts
from meterflow.plans.warehouse import Warehouse

START = dt.datetime(2025, 1, 1)
DAY = dt.timedelta(days=1)
SCHEMA = "mark_id long, unom long, building_label string, itp_label string, kind string, started_at timestamp, ended_at timestamp, confirmed boolean, note string, marked_at timestamp"


def _mark(i, confirmed, day, **other):
    row = {"unom": None, "building_label": f"дом {i}", "itp_label": None, "kind": "утечка", "started_at": START + day * DAY, "ended_at": None, "note": None, "marked_at": START + day * DAY}
    return {"mark_id": i, "confirmed": confirmed, **row, **other}


def _tables(spark, marks):
    """The marks, and traces in which real incidents moved the readings."""
    traces = [(m["mark_id"], 3.0 if m["confirmed"] else 0.1, 5.0) for m in marks if m["confirmed"] is not None]
    return spark.createDataFrame([tuple(m[c.split()[0]] for c in SCHEMA.split(", ")) for m in marks], SCHEMA), spark.createDataFrame(traces, "mark_id long, supply_peak double, hours double")


def _run(spark, marks, first="2025-01-03", refit="2025-03-01"):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="verdicts-"))
    found = verdicts.refit_on_verdicts(wh, *_tables(spark, marks), first, refit)
    return wh, {r.mark_id: r for r in found.collect()}


def test_the_better_model_is_kept_for_later_marks(spark):
    marks = [_mark(i, i % 2 == 0, 10 + i) for i in range(40)] + [_mark(100 + i, i % 2 == 0, 70 + i) for i in range(10)]
    twice = _mark(90, True, 75, building_label="дом 100", started_at=START + 70 * DAY)
    wh, found = _run(spark, [*marks, twice, _mark(200, None, 80)])
    assert set(found) == {90, *range(101, 110)}
    assert {(r.first_score, r.kept_model) for r in found.values()} == {(0.5, "refit")}
    assert all((r.refit_score > 0.5) == r.confirmed for r in found.values())
    errors = {r.model: r for r in wh.read(verdicts.ERRORS).collect()}
    assert errors["first"].squared_error == 0.25 > errors["refit"].squared_error and errors["refit"].kept
    known = {r.mark_id: r.known_at for r in wh.read(verdicts.VERDICTS).collect()}
    assert len(known) == 50 and known[90] == START + 70 * DAY and 200 not in known
    again = verdicts.score_marks(verdicts.kept_model(wh), verdicts.mark_features(*_tables(spark, marks))).collect()
    assert all(abs(r.score - found[r.mark_id].refit_score) < 1e-9 for r in again if r.mark_id > 100)


def test_scores_ignore_verdicts_that_came_later(spark):
    marks = [_mark(i, i % 3 > 0, i) for i in range(30)]
    later = [_mark(100 + i, i % 2 == 0, 70 + i) for i in range(6)]
    _, found = _run(spark, marks + later, first="2025-01-15")
    table, traces = _tables(spark, marks + later)
    turned = spark.createDataFrame(table.rdd.map(lambda r: (*r[:7], not r[7] if r[0] >= 100 else r[7], *r[8:])), SCHEMA)
    other = verdicts.refit_on_verdicts(Warehouse(spark, tempfile.mkdtemp(prefix="verdicts-")), turned, traces, "2025-01-15", "2025-03-01")
    assert {r.mark_id: (r.first_score, r.refit_score) for r in other.collect()} == {i: (r.first_score, r.refit_score) for i, r in found.items()}


def test_without_verdicts_nothing_is_known(spark):
    wh, found = _run(spark, [_mark(1, None, 1)])
    assert found == {} and verdicts.kept_model(wh) is not None
    _, found = _run(spark, [_mark(1, True, 80)])
    assert (found[1].first_score, found[1].refit_score, found[1].kept_model) == (0.5, 0.5, "first")
