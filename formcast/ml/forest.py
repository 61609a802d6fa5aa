"""Random-forest win classifier: a category dictionary and an MLlib ``Pipeline``.

A fit learns its own venue and opponent dictionary from its rows (0-based rank
in code-point order) and saves it as a table beside the forest, so scoring
never rebuilds it from the request and no list of names passes the driver.
Values unseen in training share the code -1.  Codes are plain integers, so
the forest treats them as ordered numbers rather than as categories with a
bin limit.

Settings: 50 trees, seed 1, at least 10 rows to split a node (MLlib's
nearest option is at least 5 rows in each child), and a feature subset of
floor(sqrt(n)) per split.  Depth is bounded (10 by default) because MLlib
stops at 30 and deep trees cost far more time for no gain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators.features import apply_codes, category_dictionary
from formcast.session import checkpoint_root
from formcast.sources.tables import FORM_STATS

TIME_FEATURES = ["hour", "day_code"]
FORM_FEATURES = [f"{s}_rolling" for s in FORM_STATS]
CODE_OF = {"venue": "model_venue_code", "opponent": "model_opp_code"}
MODEL_CODES = list(CODE_OF.values())

NUM_TREES = 50
SEED = 1
MIN_INSTANCES_PER_NODE = 5
MAX_DEPTH = 10
MAX_BINS = 32
# The node of each row in each tree is cached between levels up to this size. A larger cache crowds the training
# rows out of memory and fills disks; nodes are then found anew at every level, and the model is the same.
CACHED_NODE_ID_BYTES = 1 << 30
BYTES_PER_NODE_ID = 4
# Memory for the split statistics of one pass. It decides which nodes are split
# together, and with that the features drawn for each, so it is part of the model.
NODE_MEMORY_MB = 256


@dataclass(frozen=True)
class CodedForest:
    """A fitted forest and the ``(column_name, value, code)`` table it was fitted with."""

    codes: DataFrame
    pipeline: PipelineModel

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.pipeline.transform(apply_codes(rows, self.codes, CODE_OF))


def feature_names(with_form: bool) -> list[str]:
    return MODEL_CODES + TIME_FEATURES + (FORM_FEATURES if with_form else [])


def forest_pipeline(
    names: list[str], max_depth: int = MAX_DEPTH, label: str = "target",
    num_trees: int = NUM_TREES, min_instances: int = MIN_INSTANCES_PER_NODE, n_rows: int = 0,
) -> Pipeline:
    """The untrained forest over the features ``names``, for ``n_rows`` training rows."""
    assembler = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(
        labelCol=label, featuresCol="features", numTrees=num_trees, seed=SEED,
        minInstancesPerNode=min_instances, maxDepth=max_depth, maxBins=MAX_BINS,
        featureSubsetStrategy=str(max(1, int(math.floor(math.sqrt(len(names)))))),
        cacheNodeIds=n_rows * num_trees * BYTES_PER_NODE_ID <= CACHED_NODE_ID_BYTES, maxMemoryInMB=NODE_MEMORY_MB,
    )
    return Pipeline(stages=[assembler, forest])


def settings_key(with_form: bool, max_depth: int = MAX_DEPTH) -> str:
    """A text naming every setting that shapes the fitted model."""
    return (f"form={with_form},trees={NUM_TREES},seed={SEED},min={MIN_INSTANCES_PER_NODE},"
            f"depth={max_depth},bins={MAX_BINS},memory={NODE_MEMORY_MB}")


ROWS_PER_PARTITION = 10_000
MAX_ROWS_PER_PARTITION = 2_000_000
MIN_PARTITIONS = 4
# From this many partitions on, partitions grow with the table until they hold the most rows. At each
# level of the trees, every partition hands on statistics of all nodes, however few rows it has.
MANY_PARTITIONS = 24


def layout_partitions(n_rows: int) -> int:
    """Partitions of the training layout, from the row count alone.

    The forest's bootstrap depends on the layout, so deriving it from the
    data (not from session settings or cluster size) makes a fit repeat
    wherever it runs.
    """
    small, large = math.ceil(n_rows / ROWS_PER_PARTITION), math.ceil(n_rows / MAX_ROWS_PER_PARTITION)
    return max(MIN_PARTITIONS, min(small, MANY_PARTITIONS), large)


def stable_layout(rows: DataFrame, partitions: int) -> DataFrame:
    """Fix the training rows' partitioning and order, so a seeded fit repeats.

    The forest's bootstrap samples depend on which rows each partition holds;
    hashing on the row key and sorting within partitions makes that a
    function of the data alone.
    """
    return rows.repartition(partitions, "team", "date").sortWithinPartitions("team", "date")


def fit(train: DataFrame, with_form: bool, max_depth: int = MAX_DEPTH, names: list[str] | None = None, **settings) -> CodedForest:
    """Fit on ``train`` laid out by :func:`layout_partitions` (one count of the rows).

    The label and the features of the laid-out rows are stored once, so no pass over them repeats the
    shuffle. ``names`` picks other features than those of the two standard sets;
    ``settings`` are further ones of :func:`forest_pipeline`.
    """
    checkpoint_root(train.sparkSession)
    names = names or feature_names(with_form)
    codes = category_dictionary(train).checkpoint()
    coded = apply_codes(train, codes, CODE_OF).select("team", "date", settings.get("label", "target"), *names)
    n_rows = train.count()
    laid_out = stable_layout(coded, layout_partitions(n_rows)).drop("team", "date").checkpoint()
    return CodedForest(codes, forest_pipeline(names, max_depth, n_rows=n_rows, **settings).fit(laid_out))


def predict(model: CodedForest, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` (0 or 1) and ``probability_win`` to ``rows``."""
    scored = model.transform(rows)
    return scored.withColumn("predicted", F.col("prediction").cast("int")).withColumn(
        "probability_win", vector_to_array(F.col("probability"))[1]
    ).drop(*MODEL_CODES, "features", "rawPrediction", "probability", "prediction")


def likelihoods(model: CodedForest, rows: DataFrame, outcomes: dict[str, str]) -> DataFrame:
    """``predicted`` (the likeliest label) and a column with the likelihood of each label, for a model of several.

    ``outcomes`` names the column of each label, in the order of their numbers.
    """
    shares = vector_to_array(F.col("probability"))
    likeliest = F.element_at(F.array(*(F.lit(o) for o in outcomes)), F.col("prediction").cast("int") + 1)
    return model.transform(rows).select(*rows.columns, likeliest.alias("predicted"), *(shares[i].alias(c) for i, c in enumerate(outcomes.values())))


def save(model: CodedForest, path: str) -> None:
    """Save the dictionary and the forest below a new folder (an existing one is an error)."""
    model.codes.write.parquet(f"{path}/codes")
    model.pipeline.write().save(f"{path}/forest")


def load(path: str) -> CodedForest:
    codes = SparkSession.active().read.parquet(f"{path}/codes")
    return CodedForest(codes, PipelineModel.load(f"{path}/forest"))


def num_trees(model: CodedForest) -> int:
    return model.pipeline.stages[-1].getNumTrees


def num_features(model: CodedForest) -> int:
    return model.pipeline.stages[-1].numFeatures
