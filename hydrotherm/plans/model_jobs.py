"""Flood-model jobs: cell features, labels, balancing, split, fit, scoring and evaluation.

The labelled cell-year table is small (cells x years) whatever the size of
the readings, so it is checkpointed to the shared folder once per job and
the boosting rounds iterate over that, not over the raw readings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as ft
from ..operators import floods as fl
from ..operators import model as md
from ..session import ensure_checkpoint_dir, folder_path
from . import common
from .common import publish_result
from .temperature_jobs import cell_year_precipitation, cell_year_temperature

FEATURE_COLUMNS = [*ft.CELL_YEAR, "avg_tenths", *ft.LAG_COLUMNS]
LABELLED_COLUMNS = [*FEATURE_COLUMNS, "label"]
RAIN_COLUMNS = [f"prcp{i}" for i in range(1, ft.N_LAGS + 1)]
FIRST_TEST_YEAR = 2011
DEPTHS = (2, 4)
ROUNDS = (20, 100)


def cell_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell-year, the mean and the ten previous observed yearly means."""
    return ft.lag_features(cell_year_temperature(spark, data_dir))


def flood_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.positive_counts(fl.flood_cell_years(common.clean(spark, data_dir)))


def _labelled(
    spark: SparkSession, data_dir: str, fan_out: bool = True, features: DataFrame | None = None
) -> DataFrame:
    """Labelled cell-years; `features` takes the place of lags computed from the readings."""
    if features is None:
        features = cell_lag_features(spark, data_dir)
    return ft.label_cell_years(features, flood_positives(spark, data_dir), fan_out)


def flood_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged cell temperatures, one copy per flood that began in the cell-year (label 1), else label 0."""
    return _labelled(spark, data_dir).select(*LABELLED_COLUMNS)


def flood_training_set_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cell-year: label 1 if any flood began there, else 0."""
    return _labelled(spark, data_dir, fan_out=False).select(*LABELLED_COLUMNS)


def cell_year_flood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floods per one-degree cell and start year."""
    return flood_positives(spark, data_dir)


def unmatched_flood_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood cell-years the training set loses for lack of ten years of history."""
    return ft.unmatched_positives(flood_positives(spark, data_dir), cell_lag_features(spark, data_dir))


def flood_class_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood and no-flood rows of the training set and their ratio (4 places, at most 1)."""
    return md.class_counts(_labelled(spark, data_dir))


def _balanced(labelled: DataFrame) -> DataFrame:
    """Class-balanced rows; the labelled ones are checkpointed, for the ratio reads them too."""
    labelled = labelled.checkpoint(eager=True)
    return md.balance(labelled, md.class_counts(labelled).first()["ratio"])


def _split_rows(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Balanced, split training rows, checkpointed so the ratio and the fit reuse one computation."""
    ensure_checkpoint_dir(spark)
    return md.split(_balanced(_labelled(spark, data_dir, features=features))).checkpoint(eager=True)


def balanced_flood_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flood row and a seeded, hash-drawn share of no-flood rows."""
    ensure_checkpoint_dir(spark)
    return _balanced(_labelled(spark, data_dir)).select(*LABELLED_COLUMNS)


def flood_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced rows tagged 'train' (three in four) or 'test'."""
    return _split_rows(spark, data_dir).select(*LABELLED_COLUMNS, "split")


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the flood model learned from a data folder is saved."""
    return folder_path(spark, "models/flood_gbt", data_dir)


def _fit_and_save(spark: SparkSession, data_dir: str, rows: DataFrame, **params) -> PipelineModel:
    model = md.fit(rows.where(F.col("split") == "train"), **params)
    md.save(model, model_path(spark, data_dir))
    return model


def fit_flood_model(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Fit the boosted-tree classifier on the training part, save it, and list its trees."""
    model = _fit_and_save(spark, data_dir, _split_rows(spark, data_dir), **params)
    gbt = model.stages[-1]
    trees = [(i, float(w), t.numNodes, t.depth) for i, (w, t) in enumerate(zip(gbt.treeWeights, gbt.trees))]
    return spark.createDataFrame(trees, "tree int, weight double, num_nodes int, depth int")


def score_flood_cells(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Flood probability and predicted label for every cell-year with ten years of history."""
    ensure_checkpoint_dir(spark)
    features = cell_lag_features(spark, data_dir).checkpoint(eager=True)
    model = _fit_and_save(spark, data_dir, _split_rows(spark, data_dir, features), **params)
    return md.score(model, features, ft.CELL_YEAR)


def _test_scores(spark: SparkSession, data_dir: str, features: DataFrame | None = None, **params) -> DataFrame:
    rows = _split_rows(spark, data_dir, features)
    model = _fit_and_save(spark, data_dir, rows, **params)
    return md.score(model, rows.where(F.col("split") == "test"), [*ft.CELL_YEAR, "label"])


def flood_model_report(
    spark: SparkSession, data_dir: str, features: DataFrame | None = None, **params
) -> DataFrame:
    """Confusion counts and per-class proportions on the test part; stored.

    Cell lag features that are already stored can be given as `features`.
    """
    report = md.confusion_report(_test_scores(spark, data_dir, features, **params))
    return publish_result(spark, report, "flood_model_report")


def confusion_matrix(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """2x2 confusion matrix on the test part, label 1 first."""
    report = md.confusion_report(_test_scores(spark, data_dir, **params))
    return md.confusion_matrix(spark, report)


def flood_model_reload_check(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Predictions of the fitted model and of the same model loaded back from storage, per test row."""
    rows = _split_rows(spark, data_dir)
    fitted = _fit_and_save(spark, data_dir, rows, **params)
    loaded = md.load(model_path(spark, data_dir))
    test = rows.where(F.col("split") == "test")
    first = md.score(fitted, test, [*ft.CELL_YEAR, "label", *ft.LAG_COLUMNS])
    second = md.score(loaded, first.withColumnRenamed("prediction", "fitted_prediction").drop("probability"),
                      [*ft.CELL_YEAR, "label", "fitted_prediction"])
    return second.select(
        *ft.CELL_YEAR,
        "label",
        F.col("fitted_prediction").alias("prediction"),
        F.col("prediction").alias("reloaded_prediction"),
    )


def flood_model_feature_importance(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Share of each lagged temperature in the improvement that the fitted trees bring."""
    shares = md.importances(_fit_and_save(spark, data_dir, _split_rows(spark, data_dir), **params))
    rows = [(name, i, share) for i, (name, share) in enumerate(zip(ft.LAG_COLUMNS, shares), 1)]
    return spark.createDataFrame(rows, "feature string, lag int, importance double")


def flood_model_backtest(
    spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR, **params
) -> DataFrame:
    """Yearly scores of a model that learned from earlier years only, at the real flood frequency."""
    ensure_checkpoint_dir(spark)
    rows = _labelled(spark, data_dir, fan_out=False).checkpoint(eager=True)
    model = md.fit(_balanced(rows.where(F.col("year") < first_test_year)), **params)
    later = rows.where(F.col("year") >= first_test_year)
    return md.ranking_scores(md.score(model, later, ["year", "label"]), "year")


def flood_model_tuning(
    spark: SparkSession, data_dir: str, depths: tuple[int, ...] = DEPTHS, rounds: tuple[int, ...] = ROUNDS, folds: int = 3, **params
) -> DataFrame:
    """Cross-validated AUC of each tree depth and number of boosting rounds on the training part.

    The best pair is marked, fitted on the whole training part and saved as the
    flood model. Only training rows are used, so the test part stays unseen.
    """
    rows = _split_rows(spark, data_dir)
    settings = [{"max_depth": d, "max_iter": r, **params} for d in sorted(depths) for r in sorted(rounds)]
    scores = md.cross_validate(rows.where(F.col("split") == "train"), settings, folds)
    # The first of equal scores is the smaller model.
    best = max(range(len(settings)), key=lambda i: (-1.0 if scores[i] is None else scores[i], -i))
    _fit_and_save(spark, data_dir, rows, **settings[best])
    table = [(s["max_depth"], s["max_iter"], score, i == best) for i, (s, score) in enumerate(zip(settings, scores))]
    return spark.createDataFrame(table, "max_depth int, rounds int, auc double, best boolean")


def flood_model_with_precipitation(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Scores of the temperature model and of one with ten years of rain beside it, on the same test rows."""
    ensure_checkpoint_dir(spark)
    cell_years = ft.with_rain(cell_year_temperature(spark, data_dir), cell_year_precipitation(spark, data_dir))
    features = ft.lag_features(cell_years, also={"daily_tenths": "prcp"}).dropna(subset=RAIN_COLUMNS)
    rows = md.split(_balanced(_labelled(spark, data_dir, features=features))).checkpoint(eager=True)
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))

    def scores(name: str, columns: list[str]) -> DataFrame:
        scored = md.score(md.fit(train, columns, **params), test, ["label"])
        return md.ranking_scores(scored).withColumnRenamed("n_rows", "n_test").select(F.lit(name).alias("features"), "*")

    return scores("temperature", ft.LAG_COLUMNS).union(
        scores("temperature_precipitation", [*ft.LAG_COLUMNS, *RAIN_COLUMNS])
    )
