"""Grid features, labels, sampling and the flood model."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hydrotherm.operators import features as ft
from hydrotherm.operators import model as md
from hydrotherm.plans import model_jobs, temperature_jobs
from tests.conftest import flood, plan_text, reading


def _station_line(station, lat, lon):
    return f"{station} {lat:>8.4f} {lon:>9.4f}   10.0    MADE UP"


def test_cells_lags_and_fan_out(spark, inputs):
    years = list(range(1985, 1995)) + [2000]
    obs = [reading("AX000000001", f"{y}0601", y - 1900) for y in years]
    obs += [reading("AX000000002", f"{y}0601", 10) for y in years]
    obs.append(reading("AX000000009", "19900601", 10))
    folder = inputs(
        observations=obs,
        station_lines=[_station_line("AX000000001", 2.5, -0.4), _station_line("AX000000002", 2.7, 0.3),
                       _station_line("AX000000002", 2.7, 0.3)],
        floods=[flood(1, "A", "2000-03-01", 3.4, 0.2), flood(2, "A", "2000-07-01", 2.6, -0.1),
                flood(3, "A", "2000-07-01", 40.0, 40.0)],
    )
    cells = temperature_jobs.cell_year_temperature(spark, folder).collect()
    assert {(c.cell_lat, c.cell_lon) for c in cells} == {(3.0, 0.0)}
    by_year = {c.year: c.avg_tenths for c in cells}
    assert by_year[1990] == pytest.approx((90 + 10) / 2)
    (row,) = model_jobs.cell_lag_features(spark, folder).collect()
    assert row.year == 2000 and row.lag1 == by_year[1994] and row.lag10 == by_year[1985]
    labelled = model_jobs.flood_training_set(spark, folder).collect()
    assert [r.label for r in labelled] == [1, 1]
    (distinct,) = model_jobs.flood_training_set_distinct(spark, folder).collect()
    assert distinct.label == 1
    lost = model_jobs.unmatched_flood_positives(spark, folder).collect()
    assert [(r.cell_lat, r.cell_lon, r.year, r.n) for r in lost] == [(40.0, 40.0, 2000, 1)]


def test_class_ratio_and_one_class_error(spark):
    labelled = spark.createDataFrame([(1,), (0,), (0,), (0,)], "label int")
    (row,) = md.class_counts(labelled).collect()
    assert (row.positives, row.negatives, row.ratio) == (1, 3, 0.3333)
    with pytest.raises(PySparkException):
        md.class_counts(labelled.where(F.col("label") == 0)).collect()


def test_confusion_report_and_matrix(spark):
    pairs = [(1, 1.0)] * 3 + [(1, 0.0)] + [(0, 0.0)] * 2
    scored = spark.createDataFrame(pairs, "label int, prediction double")
    report = {(r.label, r.prediction): r for r in md.confusion_report(scored).collect()}
    assert {k: v.proportion for k, v in report.items()} == {(1, 1.0): 0.75, (1, 0.0): 0.25, (0, 0.0): 1.0}
    assert report[(1, 1.0)].class_count == 4
    matrix = md.confusion_matrix(spark, md.confusion_report(scored)).collect()
    assert [(r.label, r.pred_1, r.pred_0) for r in matrix] == [(1, 3, 1), (0, 0, 2)]


def _labelled_rows(spark, n):
    rows = []
    for i in range(n):
        lags = [float((i * 7 + k) % 50) for k in range(10)]
        label = 1 if lags[0] > 25 else 0
        rows.append((float(i % 90), float(i // 90), 2000 + i % 20, lags[0], *lags, label, 1))
    schema = "cell_lat double, cell_lon double, year int, avg_tenths double, " + ", ".join(
        f"lag{k} double" for k in range(1, 11)) + ", label int, copy int"
    return spark.createDataFrame(rows, schema)


def test_balance_and_split_are_repeatable_and_within_bounds(spark):
    labelled = _labelled_rows(spark, 4000)
    ratio = 0.5
    kept = md.balance(labelled, ratio)
    n_neg = labelled.where("label = 0").count()
    k_neg = kept.where("label = 0").count()
    assert abs(k_neg - n_neg * ratio) <= 4 * (n_neg * ratio * (1 - ratio)) ** 0.5 + 1
    assert kept.where("label = 1").count() == labelled.where("label = 1").count()
    again = md.balance(labelled.repartition(7), ratio)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, again.collect()))
    split = md.split(kept)
    m = split.count()
    train = split.where("split = 'train'").count()
    assert abs(train - 0.75 * m) <= 4 * (0.1875 * m) ** 0.5 + 1
    assert split.where("split = 'test'").count() + train == m


def test_model_learns_a_separable_rule_and_reloads(spark, tmp_path):
    rows = _labelled_rows(spark, 600)
    model = md.fit(rows, max_iter=10)
    scored = md.score(model, rows, ["label"])
    accuracy = scored.where(F.col("label").cast("double") == F.col("prediction")).count() / 600
    assert accuracy > 0.95
    path = str(tmp_path / "model")
    md.save(model, path)
    again = md.score(md.load(path), rows, ["label"])
    assert [r.prediction for r in scored.collect()] == [r.prediction for r in again.collect()]
    probs = [r.probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_lag_window_is_one_exchange(spark):
    cells = spark.createDataFrame([(1.0, 1.0, 2000 + i, float(i)) for i in range(12)],
                                  "cell_lat double, cell_lon double, year int, avg_tenths double")
    plan = plan_text(ft.lag_features(cells))
    assert plan.count("Window [") == 1


def test_ranking_scores_equal_a_count_of_pairs(spark):
    rows = [(2001, 1, 0.9), (2001, 0, 0.9), (2001, 0, 0.2), (2001, 1, 0.4), (2001, 0, 0.4), (2001, 0, 0.6), (2002, 0, 0.7)]
    scored = spark.createDataFrame(rows, "year int, label int, probability double")
    scored = scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    found = {r.year: tuple(r)[1:] for r in md.ranking_scores(scored, "year").collect()}
    pairs = [(p > q) + (p == q) / 2 for _, a, p in rows[:6] for _, b, q in rows[:6] if a == 1 and b == 0]
    assert found == {2001: (6, 2, 1, 2, sum(pairs) / len(pairs)), 2002: (1, 0, 0, 1, None)}
    assert tuple(md.ranking_scores(scored.where("year = 0")).first()) == (0, 0, 0, 0, None)


def test_backtest_rain_model_and_importances(spark, data_dir):
    shares = model_jobs.flood_model_feature_importance(spark, data_dir, max_iter=3).collect()
    assert [(r.feature, r.lag) for r in shares] == [(f"lag{i}", i) for i in range(1, 11)]
    assert all(r.importance >= 0 for r in shares) and abs(sum(r.importance for r in shares) - 1) < 1e-6
    years = model_jobs.flood_model_backtest(spark, data_dir, max_iter=3).collect()
    later = model_jobs.flood_training_set_distinct(spark, data_dir).where("year >= 2011")
    assert {(r.year, r.n_rows, r.n_floods) for r in years} == {
        tuple(r) for r in later.groupBy("year").agg(F.count("*"), F.sum("label")).collect()
    }
    both = model_jobs.flood_model_with_precipitation(spark, data_dir, max_iter=3).collect()
    assert [r.features for r in both] == ["temperature", "temperature_precipitation"]
    assert both[0].n_test == both[1].n_test > 0 and both[0].n_floods == both[1].n_floods
    assert all(r.true_positives <= r.n_floods and r.false_positives <= r.n_test - r.n_floods for r in both)


def test_fitted_trees_are_listed_and_every_cell_year_is_scored(spark, data_dir):
    trees = model_jobs.fit_flood_model(spark, data_dir, max_iter=3).collect()
    saved = md.load(model_jobs.model_path(spark, data_dir)).stages[-1]
    assert [(t.tree, t.weight, t.num_nodes) for t in trees] == [(i, w, t.numNodes) for i, (w, t) in enumerate(zip(saved.treeWeights, saved.trees))]
    scored = model_jobs.score_flood_cells(spark, data_dir, max_iter=3).collect()
    cells = model_jobs.cell_lag_features(spark, data_dir).select(*ft.CELL_YEAR).collect()
    assert Counter(tuple(r[c] for c in ft.CELL_YEAR) for r in scored) == Counter(map(tuple, cells))
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in scored)


def test_cross_validation_keeps_cells_together_and_leaves_out_folds_of_one_class(spark):
    rows = _labelled_rows(spark, 600)
    few, many = md.cross_validate(rows, [{"max_iter": 1, "max_depth": 1}, {"max_iter": 5}])
    assert 0.9 < few <= many <= 1
    # All rows of one cell share a fold, so no model can be both fitted and judged.
    assert md.cross_validate(rows.withColumns({"cell_lat": F.lit(1.0), "cell_lon": F.lit(2.0)}), [{"max_iter": 1}]) == [None]
    assert md.cross_validate(rows.where("label = 1"), [{"max_iter": 1}] * 2) == [None, None]


def test_copies_are_fitted_as_weights_with_the_same_result(spark):
    made = _labelled_rows(spark, 300).withColumn("k", F.when(F.col("label") == 1, F.pmod(F.xxhash64("lag1"), F.lit(9)) + 1).otherwise(1))
    copied = made.select("label", *ft.LAG_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("k").cast("int")))).drop("col")
    rows = md.weighted(md.thinned(copied, *ft.LAG_COLUMNS, "label"), 2)
    assert rows.agg(F.sum("weight")).first()[0] == copied.count()
    assert rows.count() <= 2 * copied.distinct().count() < copied.count()
    plain = md.flood_pipeline(max_iter=5).fit(copied.withColumn("label", F.col("label").cast("double")))
    expected, found = (
        [r.probability for r in md.score(m, made.orderBy(*ft.LAG_COLUMNS), ["label"]).collect()] for m in (plain, md.fit(copied, max_iter=5))
    )
    assert found == pytest.approx(expected, abs=1e-9)
    # Few copies are fitted as they are.
    assert "copies" not in md.thinned(made.select("label", *ft.LAG_COLUMNS).distinct(), *ft.LAG_COLUMNS, "label").columns


def test_tuning_marks_one_best_pair_and_saves_its_model(spark, data_dir):
    table = model_jobs.flood_model_tuning(spark, data_dir, depths=(2, 1), rounds=(3, 1)).collect()
    assert [(r.max_depth, r.rounds) for r in table] == [(1, 1), (1, 3), (2, 1), (2, 3)]
    (best,) = [r for r in table if r.best]
    first = next(r for r in table if r.auc == max(r.auc for r in table))
    assert best == first
    saved = md.load(model_jobs.model_path(spark, data_dir)).stages[-1]
    assert saved.getNumTrees == best.rounds and max(t.depth for t in saved.trees) <= best.max_depth
