"""Exact checks of the evaluation and pairing steps, using rule-based predictions.

The stand-in rule predicts a win when a team's recent goals for exceed its
recent goals against.  It needs no model, so metrics, pairing and consensus
can be verified exactly before a forest is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.scalars import win_label
from formcast.operators import metrics, pairing
from formcast.operators.form import form_table
from formcast.plans.common import CUTOFF, aliases, played, written
from formcast.plans.sql_parts import RULE_PREDICTIONS_CTE
from formcast.session import run_folder


def rule_predictions_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions for form rows from the cutoff on, with each row's opponent."""
    rows = form_table(played(spark, data_dir))
    test = rows.where(F.col("date") >= F.lit(CUTOFF).cast("date"))
    return test.select(
        "team", "date", "opponent",
        win_label("result").alias("actual"),
        F.coalesce((F.col("gf_rolling") > F.col("ga_rolling")).cast("int"), F.lit(0)).alias("predicted"),
    )


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in win calls: a win when recent goals for exceed recent goals against."""
    return rule_predictions_with_details(spark, data_dir).select("team", "date", "actual", "predicted")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted counts for the stand-in predictions, always two rows."""
    return metrics.confusion_matrix(rule_predictions(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stand-in predictions equal to the outcome."""
    return metrics.accuracy(rule_predictions(spark, data_dir))


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stand-in win calls that were wins (0.0 without win calls)."""
    return metrics.precision(rule_predictions(spark, data_dir))


def mirror_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stand-in prediction paired with the other side's prediction for the same match."""
    # Stored first, so that the form window runs once for both sides.
    preds = written(rule_predictions_with_details(spark, data_dir), run_folder(spark, "mirror_pairs"))
    pairs = pairing.mirror_pairs(preds, aliases(spark, data_dir), ["team", "actual", "predicted"], ["team", "predicted"])
    return pairs.select("date", "team_x", "team_y", "actual_x", "predicted_x", "predicted_y")


def consensus_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where this side is called to win and the other side is not."""
    return pairing.consensus(mirror_pairs(spark, data_dir))


def consensus_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of consensus picks, the wins among them, and their share."""
    return metrics.consensus_precision(consensus_picks(spark, data_dir))


# Result SQL (DuckDB, input tables as views) stating what each job returns.

RULE_PREDICTIONS_SQL = f"WITH {RULE_PREDICTIONS_CTE} SELECT team, date, actual, predicted FROM rule_preds"

CONFUSION_MATRIX_SQL = f"""
WITH {RULE_PREDICTIONS_CTE}
SELECT CAST(c.actual AS INTEGER) AS actual,
       count(p.predicted) FILTER (WHERE p.predicted = 0) AS predicted_0,
       count(p.predicted) FILTER (WHERE p.predicted = 1) AS predicted_1
FROM (VALUES (0), (1)) c(actual) LEFT JOIN rule_preds p ON p.actual = c.actual
GROUP BY c.actual
"""

ACCURACY_SQL = f"""
WITH {RULE_PREDICTIONS_CTE}
SELECT CAST(count(*) FILTER (WHERE actual = predicted) AS DOUBLE) / nullif(count(*), 0) AS accuracy FROM rule_preds
"""

PRECISION_SQL = f"""
WITH {RULE_PREDICTIONS_CTE}
SELECT coalesce(CAST(count(*) FILTER (WHERE predicted = 1 AND actual = 1) AS DOUBLE)
                / nullif(count(*) FILTER (WHERE predicted = 1), 0), 0.0) AS precision
FROM rule_preds
"""

MIRROR_PAIRS_SQL = f"WITH {RULE_PREDICTIONS_CTE} SELECT * FROM rule_pairs"

CONSENSUS_PICKS_SQL = f"WITH {RULE_PREDICTIONS_CTE} SELECT * FROM rule_pairs WHERE predicted_x = 1 AND predicted_y = 0"

CONSENSUS_PRECISION_SQL = f"""
WITH {RULE_PREDICTIONS_CTE},
picks AS (SELECT * FROM rule_pairs WHERE predicted_x = 1 AND predicted_y = 0)
SELECT count(*) AS picks, count(*) FILTER (WHERE actual_x = 1) AS hits,
       coalesce(CAST(count(*) FILTER (WHERE actual_x = 1) AS DOUBLE) / nullif(count(*), 0), 0.0) AS precision
FROM picks
"""
