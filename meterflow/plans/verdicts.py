"""Learning from dispatchers' verdicts which incident marks are real.

Verdicts are kept with the time at which they became known, so that a model of any
date can be fitted again from what was known then. The model that does better on
newer verdicts is stored and scores marks that nobody has reviewed yet.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.plans.warehouse import Warehouse
from meterflow.session import cut_lineage

VERDICTS, ERRORS, MODELS = "mark_verdicts", "mark_model_errors", "mark_models"


def examples(marks: DataFrame) -> DataFrame:
    """Reviewed marks; those that differ only in ``mark_id`` and ``marked_at`` are one, entered first."""
    same = [c for c in marks.columns if c not in ("mark_id", "marked_at")]
    reviewed = marks.where(F.col("confirmed").isNotNull())
    return reviewed.groupBy(*same).agg(F.min("mark_id").alias("mark_id"), F.min("marked_at").alias("marked_at")).select(*marks.columns)


def keep_verdicts(wh: Warehouse, marks: DataFrame) -> DataFrame:
    """Add new verdicts to those kept and return all: ``mark_id, confirmed, known_at``. A verdict once kept stays."""
    found = examples(marks).select("mark_id", "confirmed", F.col("marked_at").alias("known_at"))
    kept = wh.read(VERDICTS)
    wh.append(VERDICTS, cut_lineage(found if kept is None else found.join(kept, "mark_id", "left_anti")))
    return wh.read(VERDICTS)


def mark_features(marks: DataFrame, traces: DataFrame) -> DataFrame:
    """``mark_id`` and what is known of a mark without its verdict: the mark itself and the readings around it.

    ``traces`` comes from :func:`meterflow.operators.incidents.incident_traces`. What a mark lacks is 0 or empty.
    """
    given = marks.select(
        "mark_id", F.lower(F.trim("kind")).alias("kind"),
        *(F.col(c).isNotNull().cast("double").alias(f"has_{c}") for c in ("unom", "itp_label", "note", "ended_at")),
        ((F.unix_seconds("marked_at") - F.unix_seconds("started_at")) / 3600).alias("delay"),
    )
    measured = traces.withColumn("hours", F.log1p(F.greatest("hours", F.lit(0.0)))).withColumn("has_readings", F.lit(1.0))
    return given.join(measured, "mark_id", "left").fillna(0.0).fillna("")


def fit_model(known: DataFrame, strength: float = 0.3) -> PipelineModel:
    """A logistic model of ``confirmed`` over the columns of :func:`mark_features`.

    Two marks of which nothing is known, one real and one not, are added. So few verdicts, or verdicts
    that all agree, never make the model certain, and without any verdict every score is 0.5.
    """
    columns = [c for c in known.columns if c not in ("mark_id", "confirmed")]
    unknown = known.sparkSession.createDataFrame([(True,), (False,)], "confirmed boolean")
    rows = known.unionByName(unknown, allowMissingColumns=True).withColumn("label", F.col("confirmed").cast("double"))
    hasher = FeatureHasher(inputCols=columns, outputCol="features", numFeatures=1024)
    return PipelineModel([hasher, LogisticRegression(regParam=strength).fit(hasher.transform(rows))])


def score_marks(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``mark_id, score``: the probability that a mark is real."""
    return model.transform(features).select("mark_id", vector_to_array("probability")[1].alias("score"))


def refit_on_verdicts(wh: Warehouse, marks: DataFrame, traces: DataFrame, first_until: str, refit_until: str) -> DataFrame:
    """Compare a model of the verdicts known before ``first_until`` with one refitted on those before ``refit_until``.

    Returns ``mark_id, confirmed, first_score, refit_score, kept_model`` for every later verdict. The model
    with the smaller mean squared error there is stored for :func:`kept_model`, the errors beside it.
    """
    verdicts = keep_verdicts(wh, marks)
    rows = cut_lineage(mark_features(examples(marks), traces).join(verdicts, "mark_id"))
    before = lambda day: rows.where(F.col("known_at") < F.to_timestamp(F.lit(day))).drop("known_at")
    fitted = {"first": fit_model(before(first_until)), "refit": fit_model(before(refit_until))}
    later = rows.where(F.col("known_at") >= F.to_timestamp(F.lit(refit_until)))
    scored = later.select("mark_id", "confirmed")
    for name, model in fitted.items():
        scored = scored.join(score_marks(model, later.drop("confirmed", "known_at")).withColumnRenamed("score", f"{name}_score"), "mark_id")
    scored = cut_lineage(scored)
    error = lambda name: F.avg(F.pow(F.col(f"{name}_score") - F.col("confirmed").cast("double"), 2)).alias(name)
    errors = scored.agg(*(error(name) for name in fitted), F.count("*").alias("verdicts")).first()
    kept = "refit" if errors.verdicts and errors.refit < errors.first else "first"
    fitted[kept].write().overwrite().save(wh.path(f"{MODELS}/{refit_until[:10]}"))
    summary = [(refit_until, name, errors[name], errors.verdicts, name == kept) for name in fitted]
    wh.append(ERRORS, wh.spark.createDataFrame(summary, "fitted_until string, model string, squared_error double, verdicts long, kept boolean"))
    return scored.withColumn("kept_model", F.lit(kept))


def kept_model(wh: Warehouse) -> PipelineModel | None:
    """The model kept by the latest refit, or None before the first one."""
    errors = wh.read(ERRORS)
    latest = errors and errors.agg(F.max("fitted_until")).first()[0]
    return PipelineModel.load(wh.path(f"{MODELS}/{latest[:10]}")) if latest else None
