"""Jobs that fit, save, backtest and apply the win classifier.

Fitted pipelines are saved below the checkpoint folder, one per version of
the input log, feature set, forest settings and library version, so scoring
jobs load the saved model instead of refitting.  Fits are seeded on a fixed data layout, so refitting the same
rows gives the same model.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import formcast
from formcast.ml import forest
from formcast.operators import metrics, pairing
from formcast.operators.features import usable_rows
from formcast.operators.form import form_table
from formcast.plans.common import CUTOFF, aliases, complete_attempt, input_version, mark_complete, new_attempt, played, stored, written
from formcast.plans.feature_jobs import upcoming_fixture_features
from formcast.plans.request_jobs import parsed_requests, request_inputs
from formcast.plans.sql_parts import CURRENT_CTE, FORM_CTE, USABLE_CTE
from formcast.session import checkpoint_root, job_folder, run_folder
from formcast.sources import requests
from formcast.sources.tables import table_path

FEATURE_SETS = {"base": False, "form": True}


def _cutoff():
    return F.lit(CUTOFF).cast("date")


def modelling_rows(played_rows: DataFrame, with_form: bool) -> DataFrame:
    """Labelled rows with the model's inputs; with form, only rows that have form.

    Form is computed over all played rows and the kick-off filter applied
    afterwards, which gives the rows present in both the feature and the
    form tables without joining them.
    """
    base = form_table(played_rows) if with_form else played_rows
    cols = ["team", "date", "comp", "opponent", "venue", "result", "hour", "day_code", "target"]
    return usable_rows(base).select(*cols, *(forest.FORM_FEATURES if with_form else []))


def model_path(spark: SparkSession, data_dir: str, feature_set: str) -> str:
    """Folder of the model fitted on this version of the log with these settings."""
    version = input_version(spark, table_path(data_dir, "match_log"))
    settings = forest.settings_key(FEATURE_SETS[feature_set])
    key = hashlib.sha1(f"{version}|{settings}|{formcast.__version__}".encode()).hexdigest()[:20]
    return job_folder(spark, "models", f"{feature_set}-{key}")


def train_and_save(spark: SparkSession, data_dir: str, feature_set: str) -> tuple:
    """Fit the ``feature_set`` model on rows before the cutoff and save it."""
    checkpoint_root(spark)
    rows = modelling_rows(played(spark, data_dir), FEATURE_SETS[feature_set])
    train = stored(rows.where(F.col("date") < _cutoff()))
    model = forest.fit(train, FEATURE_SETS[feature_set])
    path = new_attempt(model_path(spark, data_dir, feature_set))
    forest.save(model, path)
    mark_complete(spark, path)
    return model, train


def saved_model(spark: SparkSession, data_dir: str, feature_set: str):
    """The model loaded from its folder for this version of the log (fitted and saved first if missing).

    The folder name encodes the input files' version and every setting that
    shapes the fit, and fits are seeded on a fixed layout, so a loaded model
    is the model a fresh fit would produce.
    """
    attempts = model_path(spark, data_dir, feature_set)
    if not complete_attempt(spark, attempts):
        train_and_save(spark, data_dir, feature_set)
    return forest.load(complete_attempt(spark, attempts))


def training_rows(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    """Rows of ``feature_set`` dated before the cutoff."""
    rows = modelling_rows(played(spark, data_dir), FEATURE_SETS[feature_set])
    return rows.where(F.col("date") < _cutoff())


def _train_summary(model, train: DataFrame) -> DataFrame:
    return train.agg(F.count(F.lit(1)).alias("n_train")).select(
        "n_train",
        F.lit(forest.num_features(model)).cast("int").alias("n_features"),
        F.lit(forest.num_trees(model)).cast("int").alias("n_trees"),
    )


def base_model_train_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four-feature model, save it with its encoders, report its size."""
    return _train_summary(*train_and_save(spark, data_dir, "base"))


def form_model_train_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the twelve-feature model (base plus form), save it, report its size."""
    return _train_summary(*train_and_save(spark, data_dir, "form"))


def test_predictions(spark: SparkSession, data_dir: str, feature_set: str, model=None) -> DataFrame:
    """Predictions of ``feature_set``'s model for rows on or after the cutoff."""
    rows = modelling_rows(played(spark, data_dir), FEATURE_SETS[feature_set])
    test = rows.where(F.col("date") >= _cutoff())
    model = model or saved_model(spark, data_dir, feature_set)
    return forest.predict(model, test).withColumnRenamed("target", "actual")


def backtest_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each feature set before the cutoff, predict the rest, report the scores.

    Each run fits its own forests.  Per-row predictions and confusion counts are written next
    to the report.
    """
    out = run_folder(spark, "backtest_evaluation_run")
    reports = []
    for name in FEATURE_SETS:
        train = stored(training_rows(spark, data_dir, name))
        model = forest.fit(train, FEATURE_SETS[name])
        preds = test_predictions(spark, data_dir, name, model).select(
            F.lit(name).alias("feature_set"), "team", "date", "comp", "actual", "predicted", "probability_win"
        )
        preds = written(preds, f"{out}/predictions/feature_set={name}").withColumn("feature_set", F.lit(name))
        confusion = metrics.confusion_matrix(preds).withColumn("feature_set", F.lit(name))
        written(confusion, f"{out}/confusion/feature_set={name}")
        n_train = train.count()
        summary = metrics.evaluation_summary(preds)
        reports.append(summary.select(
            F.lit(name).alias("feature_set"), F.lit(n_train).cast("bigint").alias("n_train"), "n_test",
            "test_win_rate", "predicted_wins", "accuracy", "precision",
        ))
    return reports[0].unionByName(reports[1])


def backtest_by_comp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form model's backtest broken down by competition."""
    preds = test_predictions(spark, data_dir, "form")
    return metrics.evaluation_summary(preds, ["comp"]).select(
        "comp", "n_test", "test_win_rate", "predicted_wins", "precision"
    )


def _form_pairs(preds: DataFrame, alias_table: DataFrame) -> DataFrame:
    return pairing.mirror_pairs(preds, alias_table, ["team", "opponent", "actual", "predicted"], ["team", "predicted"])


def _stored_predictions(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The form model's test predictions, scored once and written, so both sides of a match read them."""
    details = test_predictions(spark, data_dir, "form").select(
        "team", "date", "opponent", "result", "actual", "predicted", "probability_win"
    )
    return written(details, f"{out}/predictions")


def consensus_picks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis: form model, paired sides, and picks both sides agree on."""
    out = run_folder(spark, "consensus_picks_run")
    preds = _stored_predictions(spark, data_dir, out)
    picks = pairing.consensus(_form_pairs(preds, aliases(spark, data_dir))).select(
        "date", "team_x", "opponent_x", "team_y", "actual_x", "predicted_x", "predicted_y"
    )
    picks = written(picks, f"{out}/picks")
    written(metrics.consensus_precision(picks), f"{out}/hit_rate")
    return picks


def prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the form model's calls for the two sides of a match are consistent."""
    preds = _stored_predictions(spark, data_dir, run_folder(spark, "prediction_agreement"))
    pairs = _form_pairs(preds, aliases(spark, data_dir))
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if((F.col("predicted_x") == 1) & (F.col("predicted_y") == 1)).alias("both_win"),
        F.count_if((F.col("predicted_x") == 0) & (F.col("predicted_y") == 0)).alias("neither_win"),
        F.count_if(F.col("predicted_x") != F.col("predicted_y")).alias("one_win"),
    )


def backtest(played_rows: DataFrame, predictors: list[str], cutoff: str, include_cutoff_day: bool) -> DataFrame:
    """Fit on matches before ``cutoff``, predict the later ones, and report the scores in one row.

    ``predictors`` are any of ``venue``, ``opponent``, ``hour``, ``day_code``
    and the ``<stat>_rolling`` columns. With one of the latter, only rows that
    have form take part. Without training rows there is no model, and no row
    is predicted to be a win.
    """
    codes = dict(zip(("venue", "opponent"), forest.MODEL_CODES, strict=True))
    known = [*codes, *forest.TIME_FEATURES, *forest.FORM_FEATURES]
    if not predictors or set(predictors) - set(known):
        raise ValueError(f"predictors must be some of {known}, not {predictors}")
    day = F.lit(cutoff).cast("date")
    with_form = any(p in forest.FORM_FEATURES for p in predictors)
    rows = modelling_rows(played_rows, with_form)
    train = stored(rows.where(F.col("date") < day))
    test = rows.where(F.col("date") >= day if include_cutoff_day else F.col("date") > day)
    n_train = train.count()
    if n_train:
        model = forest.fit(train, with_form, names=[codes.get(p, p) for p in predictors])
        preds = forest.predict(model, test).withColumnRenamed("target", "actual")
    else:
        preds = test.withColumnRenamed("target", "actual").withColumn("predicted", F.lit(0))
    return metrics.evaluation_summary(preds).select(
        F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "test_win_rate", "predicted_wins", "accuracy", "precision"
    )


def backtest_chosen_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four backtests that differ in predictors, cutoff and whether the cutoff day is tested."""
    checkpoint_root(spark)
    base = ["venue", "opponent", *forest.TIME_FEATURES]
    settings = {
        "base_strict": (base, CUTOFF, False),
        "form_strict": (base + forest.FORM_FEATURES, CUTOFF, False),
        "form_only": (forest.FORM_FEATURES, CUTOFF, True),
        "later_cutoff": (base + forest.FORM_FEATURES, "2022-03-01", True),
    }
    out = run_folder(spark, "backtest_chosen_inputs")
    rows = played(spark, data_dir)
    for name, setting in settings.items():
        backtest(rows, *setting).select(F.lit(name).alias("setting"), "*").write.mode("append").parquet(out)
    return spark.read.parquet(out)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, first_month: str = "2022-01-01", concurrent_fits: int = 4
) -> DataFrame:
    """Refit the form model month by month and score each month with the model before it.

    The modelling rows are stored once; each month is one seeded fit on
    everything before it.  Months are independent, so up to
    ``concurrent_fits`` of them are submitted at once from driver threads and
    share the cluster.  Only the list of months (one value per calendar
    month) reaches the driver.
    """
    checkpoint_root(spark)
    rows = stored(modelling_rows(played(spark, data_dir), True).withColumn("month", F.trunc("date", "month")))
    out = run_folder(spark, "walk_forward_backtest")
    months = [
        r["month"] for r in rows.where(F.col("month") >= F.lit(first_month).cast("date"))
        .select("month").distinct().orderBy("month").collect()
    ]

    def one_month(month):
        train = rows.where(F.col("date") < F.lit(month))
        test = rows.where(F.col("month") == F.lit(month))
        model = forest.fit(train, True)
        preds = forest.predict(model, test).withColumnRenamed("target", "actual")
        n_train = train.count()
        stats = metrics.evaluation_summary(preds).select(
            F.lit(month).alias("month"), F.lit(n_train).cast("bigint").alias("n_train"), "n_test",
            "predicted_wins", "precision",
        )
        stats.write.parquet(f"{out}/{month:%Y-%m}")

    if not months:
        return spark.createDataFrame([], "month date, n_train bigint, n_test bigint, predicted_wins bigint, precision double")
    with ThreadPoolExecutor(max_workers=max(1, concurrent_fits)) as pool:
        list(pool.map(one_month, months))
    results = spark.read.option("recursiveFileLookup", "true").parquet(out)
    return results.select("month", "n_train", "n_test", "predicted_wins", "precision")


def score_upcoming_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form-model predictions for fixtures still unplayed, written as a table."""
    rows = upcoming_fixture_features(spark, data_dir).where(F.col("hour").isNotNull())
    scored = forest.predict(saved_model(spark, data_dir, "form"), rows)
    out = scored.select("team", "date", "predicted", "probability_win", "opponent")
    out = written(out, f"{run_folder(spark, 'score_upcoming_fixtures')}/scores")
    return out.select("team", "date", F.col("predicted").alias("prediction"), F.col("probability_win").alias("probability"))


def upcoming_consensus_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unplayed matches where one side is called to win and the other not."""
    rows = upcoming_fixture_features(spark, data_dir).where(F.col("hour").isNotNull())
    scored = forest.predict(saved_model(spark, data_dir, "form"), rows)
    scored = scored.select("team", "date", "opponent", "predicted")
    scored = written(scored, f"{run_folder(spark, 'upcoming_consensus_picks')}/predictions")
    pairs = pairing.mirror_pairs(scored, aliases(spark, data_dir), ["team", "predicted"], ["team", "predicted"])
    return pairing.consensus(pairs).select("date", "team_x", "team_y", "predicted_x", "predicted_y")


def score_requests(parsed: DataFrame, alias_table: DataFrame, model) -> DataFrame:
    """``(request_id, prediction)`` for each accepted request, from its earliest line."""
    return score_accepted(requests.accepted_once(parsed), alias_table, model)


def score_accepted(accepted: DataFrame, alias_table: DataFrame, model) -> DataFrame:
    """``(request_id, prediction)`` for requests known to be readable, one row each."""
    inputs = request_inputs(accepted, alias_table)
    return forest.predict(model, inputs).select("request_id", F.col("predicted").alias("prediction"))


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a batch of JSON requests with the saved base model.

    Predictions are written as JSON lines and rejected lines, with their
    reason, as a table beside them.
    """
    out = run_folder(spark, "batch_score_requests")
    parsed = parsed_requests(spark, data_dir)
    written(requests.rejected(parsed), f"{out}/rejected")
    model = saved_model(spark, data_dir, "base")
    preds = score_requests(parsed, aliases(spark, data_dir), model)
    preds.write.json(f"{out}/predictions")
    return spark.read.schema("request_id bigint, prediction int").json(f"{out}/predictions")



# Result SQL (DuckDB, input tables as views) for the parts of the model jobs
# that the data fixes: the size of the training set and of the model.

BASE_MODEL_TRAIN_SAVE_SQL = f"""
WITH {CURRENT_CTE}, {USABLE_CTE}
SELECT count(*) AS n_train, 4 AS n_features, 50 AS n_trees FROM usable WHERE date < DATE '2022-01-01'
"""

FORM_MODEL_TRAIN_SAVE_SQL = f"""
WITH {FORM_CTE}, {USABLE_CTE}
SELECT count(*) AS n_train, 12 AS n_features, 50 AS n_trees
FROM usable u JOIN form_rows f ON f.team = u.team AND f.date = u.date
WHERE u.date < DATE '2022-01-01'
"""
