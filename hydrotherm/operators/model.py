"""Flood classifier: class balancing, a repeatable split, boosted trees, scoring and confusion tables.

Sampling decisions come from a hash of each row's key and the seed, not from
task-local random streams, so the same seed and input give the same rows
however the data is partitioned and whichever executors run the tasks.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..functions.columns import round_half_up
from .features import CELL, CELL_YEAR, LAG_COLUMNS

BALANCE_SEED = 1000
SPLIT_SEED = 7
FOLD_SEED = 21
TRAIN_SHARE = 0.75
COPIES = "copies"


def unit_hash(seed: int, *cols: str):
    """A number in [0, 1) from the seed and the row's key columns, uniform over keys."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53))).cast("double")


def class_counts(labelled: DataFrame) -> DataFrame:
    """positives, negatives and their ratio rounded to 4 places and capped at 1.

    Fails with a clear error when either class is empty, because no ratio
    can balance a single class.
    """
    pos = F.count_if(F.col("label") == 1)
    neg = F.count_if(F.col("label") == 0)
    counts = labelled.agg(pos.alias("positives"), neg.alias("negatives"))
    one_class = (F.col("positives") == 0) | (F.col("negatives") == 0)
    error = F.raise_error(F.lit("flood_class_ratio: the training set needs rows of both labels")).cast("boolean")
    # The test stands in a filter, which no plan can leave out.
    both = counts.where(F.when(one_class, error).otherwise(True))
    ratio = round_half_up(F.try_divide(F.col("positives"), F.col("negatives")), 4)
    return both.select("positives", "negatives", F.least(ratio, F.lit(1.0)).alias("ratio"))


def balance(labelled: DataFrame, ratio: float, seed: int = BALANCE_SEED) -> DataFrame:
    """Keep every label-1 row and each label-0 row with probability `ratio` (a key hash with `seed`)."""
    keep = (F.col("label") == 1) | (unit_hash(seed, *CELL_YEAR, "copy") < F.lit(ratio))
    return labelled.where(keep)


def split(balanced: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Tag each row 'train' with probability `train_share`, else 'test'.

    Copies of one fanned-out row carry distinct `copy` numbers, so each is
    an independent draw.
    """
    u = unit_hash(seed, *CELL_YEAR, "copy", "label")
    return balanced.withColumn(
        "split", F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    )


def flood_pipeline(
    max_iter: int = 100, max_depth: int = 2, min_instances: int = 2, seed: int = 42, columns: list[str] = LAG_COLUMNS
) -> Pipeline:
    """Feature columns (the ten lags) -> imputed -> vector -> gradient-boosted trees (no year, position or current mean).

    A lag is NULL when every station mean of that cell-year was NULL; trees
    cannot split on missing values, so the imputer (fitted on the training
    rows, saved with the model) fills it with that lag's training mean.
    """
    filled = [f"{c}_filled" for c in columns]
    imputer = Imputer(inputCols=columns, outputCols=filled, strategy="mean")
    assembler = VectorAssembler(inputCols=filled, outputCol="features")
    gbt = GBTClassifier(
        labelCol="label",
        featuresCol="features",
        maxIter=max_iter,
        maxDepth=max_depth,
        minInstancesPerNode=min_instances,
        seed=seed,
    )
    return Pipeline(stages=[imputer, assembler, gbt])


def thinned(rows: DataFrame, *columns: str) -> DataFrame:
    """`rows` or, where that at least halves them, the distinct values of `columns` with their number of `copies`.

    There are as many partitions as before, for every boosting round starts a task for each.
    """
    counted = rows.groupBy(*columns).agg(F.count("*").alias(COPIES))
    distinct, total = counted.agg(F.count("*"), F.sum(COPIES)).first()
    return counted.coalesce(rows.rdd.getNumPartitions()) if distinct and 2 * distinct <= total else rows


def weighted(counted: DataFrame, least: int) -> DataFrame:
    """Counted rows with a `weight` in place of `copies`, at most `least` rows for all copies of one.

    A tree asks for a least number of rows on each side of a split. With that
    many rows left of every row's copies, it allows the same splits as with all.
    """
    kept = F.least(F.col(COPIES), F.lit(least))
    numbered = counted.withColumn("part", F.explode(F.sequence(F.lit(1).cast("long"), kept)))
    weight = F.when(F.col("part") == 1, F.col(COPIES) - kept + 1).otherwise(1).cast("double")
    return numbered.withColumn("weight", weight).drop("part", COPIES)


def fit(train: DataFrame, columns: list[str] = LAG_COLUMNS, **params) -> PipelineModel:
    """Fit the flood pipeline on training rows (persisted for the boosting rounds, then released).

    A cell-year has a copy for each of its floods. Where copies abound, equal rows
    are fitted as one with a weight, so the work is bounded by the cell-years,
    however many floods there are. The trees are the same up to rounding.
    """
    return _fit(thinned(train, *columns, "label"), columns, **params)


def _fit(rows: DataFrame, columns: list[str] = LAG_COLUMNS, **params) -> PipelineModel:
    """Fit rows that `thinned` returned."""
    pipeline = flood_pipeline(columns=columns, **params)
    imputer, assembler, gbt = pipeline.getStages()
    copies = [COPIES] if COPIES in rows.columns else []
    rows = rows.select(*columns, F.col("label").cast("double").alias("label"), *copies)
    if copies:
        rows = weighted(rows, gbt.getMinInstancesPerNode())
    rows = rows.persist()
    try:
        if copies:
            # The means of the imputer are those of all copies.
            means = imputer.fit(rows.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("weight").cast("int")))))
            pipeline = Pipeline(stages=[means, assembler, gbt.setWeightCol("weight")])
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of label 1 and the predicted label (1.0 when the probability is above 0.5)."""
    out = model.transform(rows)
    prob = vector_to_array("probability")[1]
    return out.select(
        *keep,
        prob.alias("probability"),
        F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def importances(model: PipelineModel) -> list[float]:
    """Each feature's share of the improvement that all splits bring; all 0 when no tree has a split."""
    return [float(x) for x in model.stages[-1].featureImportances.toArray()]


def ranking_scores(scored: DataFrame, *by: str) -> DataFrame:
    """Rows, floods, true and false positives and AUC per group (of all rows without a group).

    AUC is the chance that a random flood row gets a higher probability than a
    random other row, equal ones counting half; NULL when one class is missing.
    Rows are counted per probability first, so the ordered window sees each
    probability once. A row with `copies` counts that many times.
    """
    flood = F.col("label") == 1
    copies = F.col(COPIES) if COPIES in scored.columns else F.lit(1).cast("long")
    number = lambda which: F.sum(F.when(which, copies).otherwise(0))
    levels = scored.groupBy(*by, "probability", "prediction").agg(number(flood).alias("pos"), number(~flood).alias("neg"))
    lower = Window.partitionBy(*by).orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    flagged = lambda c: total(F.when(F.col("prediction") == 1.0, F.col(c)).otherwise(0))
    wins = F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2))
    return levels.groupBy(*by).agg(
        total(F.col("pos") + F.col("neg")).alias("n_rows"), total("pos").alias("n_floods"),
        flagged("pos").alias("true_positives"), flagged("neg").alias("false_positives"),
        F.try_divide(wins, F.sum("pos").cast("double") * F.sum("neg")).alias("auc"),
    )


def cross_validate(
    rows: DataFrame, settings: list[dict], folds: int = 3, seed: int = FOLD_SEED, parallelism: int = 4
) -> list[float | None]:
    """Mean AUC over the folds for each set of `flood_pipeline` settings.

    A grid cell falls into one fold with all its years, because they share
    their lags. A fold is left out when it, or all others together, lack one of
    the classes; without any fold left the score is None. Up to `parallelism`
    models are fitted at a time.
    """
    dealt = rows.withColumn("fold", F.floor(unit_hash(seed, *CELL) * folds).cast("int"))
    dealt = thinned(dealt, "fold", *LAG_COLUMNS, "label").persist()
    copies = [COPIES] if COPIES in dealt.columns else []
    try:
        # One row per fold and class.
        sizes = {(r["fold"], r["label"]): r["n"] for r in dealt.groupBy("fold", "label").agg(F.sum(*copies or [F.lit(1)]).alias("n")).collect()}
        total = {label: sum(n for (_, x), n in sizes.items() if x == label) for label in (0, 1)}
        usable = [f for f in range(folds) if all(0 < sizes.get((f, x), 0) < total[x] for x in (0, 1))]

        def auc(job: tuple[dict, int]) -> float:
            params, fold = job
            model = _fit(dealt.where(F.col("fold") != fold), **params)
            return ranking_scores(score(model, dealt.where(F.col("fold") == fold), ["label", *copies])).first()["auc"]

        jobs = [(params, fold) for params in settings for fold in usable]
        with ThreadPool(parallelism) as pool:
            found = pool.map(inheritable_thread_target(rows.sparkSession)(auc), jobs, chunksize=1)
    finally:
        dealt.unpersist()
    return [sum(part) / len(part) if (part := found[i * len(usable) : (i + 1) * len(usable)]) else None for i in range(len(settings))]


def confusion_report(scored: DataFrame) -> DataFrame:
    """Rows per (label, prediction), the size of each true class and the share of the class.

    The class totals come from a window over the (at most four) pair counts,
    not a second pass over the scored rows.
    """
    pairs = scored.groupBy(F.col("label").cast("int").alias("label"), "prediction").agg(
        F.count(F.lit(1)).alias("n")
    )
    class_count = F.sum("n").over(Window.partitionBy("label"))
    return pairs.select(
        "label",
        "prediction",
        "n",
        class_count.cast("bigint").alias("class_count"),
        (F.col("n") / class_count).alias("proportion"),
    )


def confusion_matrix(spark: SparkSession, report: DataFrame) -> DataFrame:
    """2x2 matrix, true classes as rows (label 1 then 0); absent pairs give 0."""
    labels = spark.createDataFrame(
        [(1,), (0,)], StructType([StructField("label", IntegerType(), False)])
    )
    wide = report.groupBy("label").agg(
        F.sum(F.when(F.col("prediction") == 1.0, F.col("n"))).alias("pred_1"),
        F.sum(F.when(F.col("prediction") == 0.0, F.col("n"))).alias("pred_0"),
    )
    return (
        labels.join(wide, "label", "left")
        .select(
            "label",
            F.coalesce("pred_1", F.lit(0)).cast("bigint").alias("pred_1"),
            F.coalesce("pred_0", F.lit(0)).cast("bigint").alias("pred_0"),
        )
        .orderBy(F.desc("label"))
    )
