"""Scoring requests: one JSON object per line, validated with built-ins.

Bodies are decoded with ``try_parse_json`` into a VARIANT, so types can be
checked field by field (an integer ``request_id``, text for the others)
without a Python UDF.  Each line gets the first reason it cannot be
answered, or NULL when it can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.scalars import hour_from_time, parse_match_date

TEXT_FIELDS = ("venue", "opponent", "time", "date")


#: What the second parser reads of a body; it takes the last of repeated fields.
_FIELDS = "struct<" + ", ".join(f"{name}: variant" for name in ("request_id", *TEXT_FIELDS)) + ">"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _second_reading(text: Column) -> Column:
    """The fields of a body that is one JSON object, whether or not it repeats a field; else NULL."""
    in_list = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{_FIELDS}>", _STRICT)
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"struct<v: {_FIELDS}>", _STRICT)["v"]
    return F.when((F.size(in_list) == 1) & F.get(in_list, F.lit(0)).isNotNull(), member)


def parse_requests(raw: DataFrame, body: str = "body") -> DataFrame:
    """Add ``request_id``, the four text fields and ``reason`` to each raw line.

    ``reason`` is the first of ``invalid_json`` (not exactly one JSON object),
    ``missing_field`` (``request_id`` absent, NULL or not an integer, or a
    text field absent, NULL or not text), ``bad_date`` and ``bad_time``. Of a
    field that an object repeats, the last value counts.
    """
    text = F.col(body)
    # The parser stops after the first value of a text. Inside a list and as a
    # member of an object, anything that follows the value becomes an error or
    # a second element. It also refuses objects that repeat a field, which the
    # second reading allows.
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    v = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")
    is_object = (
        F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))
        & in_list.isNotNull()
        & F.try_variant_get(in_list, "$[1]", "variant").isNull()
    )
    names = ("request_id", *TEXT_FIELDS)
    fields = F.when(is_object, F.struct(*(F.try_variant_get(v, f"$.{n}", "variant").alias(n) for n in names))).when(v.isNull(), _second_reading(text))
    parsed = raw.withColumn("_fields", fields)
    kinds = {n: F.coalesce(F.schema_of_variant(F.col(f"_fields.{n}")), F.lit("")) for n in names}
    id_is_integer = kinds["request_id"] == "BIGINT"
    has_fields = id_is_integer
    for name in TEXT_FIELDS:
        has_fields = has_fields & (kinds[name] == "STRING")
    out = parsed.select(
        *raw.columns,
        F.when(id_is_integer, F.try_variant_get(F.col("_fields.request_id"), "$", "bigint")).alias("request_id"),
        *[F.try_variant_get(F.col(f"_fields.{n}"), "$", "string").alias(n) for n in TEXT_FIELDS],
        F.col("_fields").isNotNull().alias("_is_object"),
        has_fields.alias("_has_fields"),
    )
    reason = (
        F.when(~F.col("_is_object"), "invalid_json")
        .when(~F.col("_has_fields"), "missing_field")
        .when(parse_match_date("date").isNull(), "bad_date")
        .when(hour_from_time("time").isNull(), "bad_time")
    )
    return out.withColumn("reason", reason).drop("_is_object", "_has_fields")


def rejected(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be answered, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("received_at", "body", "reason")


def accepted_once(parsed: DataFrame) -> DataFrame:
    """One accepted line per ``request_id``: the earliest received.

    ``min_by`` is an aggregate, so retries of one request are combined
    map-side and a heavily retried request never lands whole in one task.
    """
    ok = parsed.where(F.col("reason").isNull())
    earliest = ok.groupBy("request_id").agg(
        F.min_by(F.struct("received_at", *TEXT_FIELDS), "received_at").alias("_first")
    )
    return earliest.select("request_id", *[F.col(f"_first.{c}").alias(c) for c in ("received_at",) + TEXT_FIELDS])


def request_retries(parsed: DataFrame) -> DataFrame:
    """Request ids seen on two or more lines, with timing and body agreement."""
    keyed = parsed.where(F.col("request_id").isNotNull())
    grouped = keyed.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        (F.min("body") == F.max("body")).alias("same_body"),
    )
    return grouped.where(F.col("copies") >= 2)


def read_request_files(spark, path: str) -> DataFrame:
    """Scoring requests from JSON-lines files: one body per line, stamped with the file's time.

    Lines are read as text (so malformed lines survive to be rejected with a
    reason) and ``received_at`` is the modification time of the file that
    delivered them, from Spark's file metadata column.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("body"),
    )
    return lines.where(F.length(F.trim(F.col("body"))) > 0)
