"""Secret scans with a ledger of blobs, so that no content is scanned twice.

Every version of every file is addressed by the hash of its content. Only
blobs that the ledger does not yet hold for the current rules are scanned, and
what is found in a blob is joined back to each path that ever held it. All of
it runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.plans.common import folders, new_attempt


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if its ``group`` has ``least`` characters or more.

    Texts in which ``test`` finds nothing cannot hold a match that counts.
    """

    kind: str
    pattern: str
    group: int
    least: int
    test: str = ""


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32, r"[0-9a-f]{32}"),
    Rule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("prefixed", r"(?:gh[oprsu]_|github_pat_|xox[abprs]-|sk_live_)[A-Za-z0-9_-]+", 0, 20),
)
RULE_VERSION = 1
#: Contents of more than one row in so many are spread over tasks.
HEAVY = 1000


def blob_id(text: Column) -> Column:
    """The address of a content; null counts as an empty text."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256)


def _lengths(text: Column, rank: int, rule: Rule) -> Column:
    """For each match, in order: the lengths of the text before it, of the match and of its group."""
    hits = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length) if rule.group else hits
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.struct(F.lit(rank).alias("rank"), F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value")).alias("matches"))
    return F.when(text.rlike(rule.test or rule.pattern), found)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES, rule_version: int = RULE_VERSION) -> DataFrame:
    """Findings of each blob (``blob_id``, ``text``) that has any.

    A match's place is the length of all that comes before it, so a running
    sum over the matches of a blob gives the offsets, in code points.
    """
    text = F.col("text")
    found = blobs.select("blob_id", F.explode(F.array_compact(F.array(*(_lengths(text, i, r) for i, r in enumerate(rules))))).alias("f"))
    matches = found.select("blob_id", F.col("f.rank").alias("rank"), F.posexplode("f.matches").alias("n", "m")).where("m.hit is not null")
    so_far = Window.partitionBy("blob_id", "rank").orderBy("n")
    least = F.element_at(F.array(*(F.lit(r.least) for r in rules)), F.col("rank") + 1)
    kind = F.element_at(F.array(*(F.lit(r.kind) for r in rules)), F.col("rank") + 1)
    spans = matches.withColumn("end", F.sum(F.col("m.gap") + F.col("m.hit")).over(so_far)).where(F.col("m.value") >= least)
    span = F.struct((F.col("end") - F.col("m.hit")).alias("start"), "rank", kind.alias("kind"), "end")
    return spans.groupBy("blob_id").agg(F.array_sort(F.collect_list(span)).alias("findings")).withColumn("rule_version", F.lit(rule_version))


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, rule_version: int = RULE_VERSION, text: str = "text") -> DataFrame:
    """Ledger rows (``blob_id``, ``rule_version``, ``findings``) of the blobs that ``ledger`` lacks.

    Append the result to the ledger after each scan. A blob without findings
    gets a row with none, so it is not scanned again under the same rules.
    """
    blobs = versions.select(blob_id(F.col(text)).alias("blob_id"), F.col(text).cast("string").alias("text"))
    if ledger is not None:
        known = ledger.where(F.col("rule_version") == rule_version).select("blob_id")
        blobs = blobs.join(known, "blob_id", "left_anti")
    blobs = blobs.dropDuplicates(["blob_id"])
    found = scan_blobs(blobs, rules, rule_version)
    return blobs.select("blob_id").join(found.drop("rule_version"), "blob_id", "left").select(
        "blob_id", F.lit(rule_version).alias("rule_version"), F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)).alias("findings")
    )


def updated_ledger(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES, rule_version: int = RULE_VERSION, text: str = "text") -> DataFrame:
    """The ledger stored below ``folder``, after a scan of the contents in ``versions`` that it lacks.

    Each scan adds a folder of its own, and only complete ones are read. Scans
    that run at the same time may both list a blob; readers take it once.
    """
    spark = versions.sparkSession

    def stored() -> DataFrame | None:
        done = [f"{folder}/{name}" for name, complete in folders(spark, folder).items() if complete]
        return spark.read.parquet(*done) if done else None

    scan_versions(versions, stored(), rules, rule_version, text).write.parquet(new_attempt(folder))
    return stored()


def findings_by_path(versions: DataFrame, ledger: DataFrame, path: str = "doc_id", rule_version: int = RULE_VERSION, text: str = "text") -> DataFrame:
    """``path`` and the findings of its content, for every row of ``versions``.

    Where more than one row in ``HEAVY`` has the same content, these rows are
    dealt to several tasks, and its findings are sent to each of them. At most
    ``HEAVY`` contents can be that common.
    """
    rows = versions.select(F.col(path), blob_id(F.col(text)).alias("blob_id"))
    copies, least = rows.groupBy("blob_id").count(), versions.count() // HEAVY + 1
    common = copies.where(F.col("count") > least).select("blob_id", F.ceil(F.col("count") / least).cast("int").alias("parts"))
    last = F.coalesce("parts", F.lit(1)) - 1
    dealt = rows.join(F.broadcast(common), "blob_id", "left").withColumn("part", F.pmod(F.xxhash64(F.col(path)), last + 1).cast("int")).drop("parts")
    found = ledger.where((F.col("rule_version") == rule_version) & (F.size("findings") > 0)).select("blob_id", "findings").dropDuplicates(["blob_id"])
    found = found.join(F.broadcast(common), "blob_id", "left").select("blob_id", "findings", F.explode(F.sequence(F.lit(0), last)).alias("part"))
    none = F.array().cast(ledger.schema["findings"].dataType)
    return dealt.join(found, ["blob_id", "part"], "left").select(path, "blob_id", F.coalesce("findings", none).alias("findings"))
