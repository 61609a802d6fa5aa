"""Fill-in-the-middle examples: a text's middle part moved behind its prefix and suffix.

A text is counted in units: a run of ASCII letters, or any other character. One
match of a pattern with counted groups then cuts off the prefix and the middle.
The groups are possessive, as units can be matched in one way only; the match
never goes back and needs no stack, however long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
#: What stands before the prefix, the suffix and the middle.
MARK = "<[PSM]>"


@dataclass(frozen=True)
class Settings:
    """Shares of texts in percent: those left plain, and those of the others with the suffix first.

    Cuts and forms follow from ``seed`` and the id alone, so each run makes the same ones.
    """

    seed: int = 1
    plain_percent: int = 10
    suffix_first_percent: int = 20


def _numbers(key: Column) -> list[Column]:
    """Four unsigned 32-bit numbers from the hash of ``key``."""
    code = F.sha2(key.cast("binary"), 256)
    return [F.conv(F.substring(code, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def transform(docs: DataFrame, settings: Settings = Settings(), text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n`` (units), ``form`` and ``output`` for each row of ``docs``.

    Forms: ``psm`` is ``<P>``prefix``<S>``suffix``<M>``middle, ``spm`` has the
    suffix with its mark first, and ``plain`` is the text as it was. Texts that
    are null (taken as empty), empty or hold a mark stay plain. Rows with equal
    ids are cut at the same hash values; a null id counts as an empty one.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    one, two, plain, order = _numbers(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    units = F.col("n") + 1
    form = (
        F.when((F.col("n") == 0) | F.col("text").rlike(MARK) | (plain % 100 >= 100 - settings.plain_percent), "plain")
        .when(order % 100 < settings.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cut = rows.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long")).select(
        "*", form.alias("form"), F.least(one % units, two % units).alias("start"), F.greatest(one % units, two % units).alias("end")
    )
    groups = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*+)", F.col("start"), F.col("end") - F.col("start"))
    moved = F.regexp_replace("text", groups, F.when(F.col("form") == "psm", "<P>$1<S>$3<M>$2").otherwise("<S>$3<P>$1<M>$2"))
    return cut.select("doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(moved).alias("output"))


def parts(output: Column | str, form: Column | str) -> Column:
    """The parts ``prefix``, ``middle`` and ``suffix`` of an output; a plain one is all prefix."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    pieces = F.split(output, MARK)
    first, second, middle = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))

    def named(prefix: Column, middle: Column, suffix: Column) -> Column:
        return F.struct(prefix.alias("prefix"), middle.alias("middle"), suffix.alias("suffix"))

    nothing = F.lit("")
    return F.when(form == "plain", named(output, nothing, nothing)).when(form == "psm", named(first, middle, second)).otherwise(named(second, middle, first))
