"""Known names nearest to a text, by single-character edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(text: Column, length: Column, number: int, pieces: int, shift: Column | int = 0) -> Column:
    """Where piece ``number`` of a name of ``length`` characters lies, read from ``text`` with a shift."""
    start, end = (F.floor(length * i / pieces).cast("int") for i in (number, number + 1))
    return F.struct(length.alias("length"), F.lit(number).alias("number"), F.substring(text, start + 1 + shift, end - start).alias("piece"))


def nearest_names(texts: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """Add ``suggestion`` and ``distance`` to ``texts(text)`` from ``names(name)``, both null if none is near enough.

    The distance counts characters to insert, delete or replace, both sides in
    lower case; at most ``most`` count as near. Ties go to the smallest name by code point.

    No text is compared with every name. A name cut into ``most + 1`` pieces
    keeps at least one of them whole after ``most`` edits, moved by at most ``most``
    characters. Texts and names are therefore joined on such a piece, and only those pairs
    are measured. A text has a fixed number of pieces, however long it is.
    """
    pieces = most + 1
    name, text = F.lower("name"), F.lower("text")
    cut = F.array(*(_piece(name, F.char_length(name), i, pieces) for i in range(pieces)))
    known = names.where(F.col("name").isNotNull()).distinct().select("name", F.explode(F.array_distinct(cut)).alias("key"))

    size = F.char_length(text)
    places = F.transform(
        F.sequence(F.greatest(size - most, F.lit(0)), size + most),
        lambda length: F.array(*(_piece(text, length, i, pieces, shift) for i in range(pieces) for shift in range(-most, most + 1))),
    )
    wanted = texts.select("text").distinct().select("text", F.explode(F.array_distinct(F.flatten(places))).alias("key"))

    distance = F.levenshtein(text, name, most)
    near = wanted.join(known, "key").select("text", F.struct(distance.alias("distance"), "name").alias("found")).where("found.distance >= 0")
    best = near.groupBy("text").agg(F.min("found").alias("found"))
    return texts.join(best, "text", "left").select(*texts.columns, F.col("found.name").alias("suggestion"), F.col("found.distance").alias("distance"))
