"""Jobs over scoring requests that need no model: rejections, retries, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators.features import apply_codes, training_dictionary, usable_rows, with_new_team
from formcast.operators.names import nearest_names
from formcast.functions.scalars import day_code, hour_from_time, parse_match_date
from formcast.plans.common import CUTOFF, aliases, current, played, table, written
from formcast.plans.sql_parts import CURRENT_CTE, DICTIONARY_CTE, REQUESTS_CTE, USABLE_CTE, date_of, hour_of
from formcast.session import run_folder
from formcast.sources import requests


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request line with its fields and the first reason it cannot be answered."""
    return requests.parse_requests(table(spark, data_dir, "score_requests"))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request lines that cannot be answered, with their reason."""
    return requests.rejected(parsed_requests(spark, data_dir))


def request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids sent on more than one line."""
    return requests.request_retries(parsed_requests(spark, data_dir))


def request_inputs(accepted: DataFrame, alias_table: DataFrame) -> DataFrame:
    """Model inputs of accepted requests: trimmed, aliased opponent, hour and weekday.

    Venue is used as given; ``venue`` and ``opponent`` keep their text so a
    saved model can code them with its own encoders.
    """
    trimmed = accepted.withColumn("opponent_text", F.trim("opponent"))
    named = with_new_team(trimmed, alias_table, team_col="opponent_text", out="opponent_name")
    parsed_date = parse_match_date("date")
    return named.select(
        "request_id", "venue", F.col("opponent_name").alias("opponent"),
        hour_from_time("time").alias("hour"), day_code(parsed_date).alias("day_code"),
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four base features of each accepted request, coded with the training dictionary."""
    accepted = requests.accepted_once(parsed_requests(spark, data_dir))
    inputs = request_inputs(accepted, aliases(spark, data_dir))
    dictionary = training_dictionary(usable_rows(played(spark, data_dir)), CUTOFF)
    coded = apply_codes(inputs, dictionary)
    return coded.select("request_id", "venue_code", "opp_code", "hour", "day_code")


def request_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent names in readable requests that match no known club, with the name probably meant, written as a table.

    Each of them is a candidate for the alias table: the model treats it as a club it never saw.
    """
    readable = parsed_requests(spark, data_dir).where(F.col("reason").isNull())
    asked = readable.groupBy(F.trim("opponent").alias("text")).agg(F.count(F.lit(1)).alias("lines"))
    names = current(spark, data_dir).select(F.col("opponent").alias("name")).union(aliases(spark, data_dir).select("name")).distinct()
    unknown = asked.join(names, asked["text"] == names["name"], "left_anti")
    found = nearest_names(unknown, names).select(F.col("text").alias("opponent"), "lines", "suggestion", "distance")
    return written(found, f"{run_folder(spark, 'request_name_suggestions')}/suggestions")


# Result SQL (DuckDB, input tables as views) stating what each job returns.

REJECTED_REQUESTS_SQL = f"WITH {REQUESTS_CTE} SELECT received_at, body, reason FROM req_checked WHERE reason IS NOT NULL"

REQUEST_RETRIES_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, count(*) AS copies, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       min(body) = max(body) AS same_body
FROM req_fields WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) >= 2
"""

REQUEST_FEATURES_SQL = f"""
WITH {CURRENT_CTE}, {USABLE_CTE}, {DICTIONARY_CTE}, {REQUESTS_CTE},
named AS (
  SELECT r.*, coalesce(a.canonical, trim(r.opponent)) AS opponent_name
  FROM accepted r LEFT JOIN team_aliases a ON a.name = trim(r.opponent)
)
SELECT n.request_id, coalesce(v.code, -1) AS venue_code, coalesce(o.code, -1) AS opp_code,
       {hour_of('n.time')} AS hour, CAST(isodow({date_of('n.date')}) - 1 AS INTEGER) AS day_code
FROM named n
LEFT JOIN dictionary v ON v.column_name = 'venue' AND v.value = n.venue
LEFT JOIN dictionary o ON o.column_name = 'opponent' AND o.value = n.opponent_name
"""
