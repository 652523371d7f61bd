"""Laws that hold on the shared test tables, whatever their content."""

from pyspark.sql import functions as F

from hydrotherm.plans import common, flood_jobs, model_jobs, temperature_jobs


def test_flood_counts_sum_to_the_archive(spark, odd_dir):
    total = common.table(spark, odd_dir, "floods").count()
    assert flood_jobs.floods_by_country_table(spark, odd_dir).agg(F.sum("n")).first()[0] == total
    assert flood_jobs.floods_per_year_table(spark, odd_dir).agg(F.sum("n")).first()[0] == total


def test_split_covers_the_balanced_rows_once(spark, odd_dir):
    split = model_jobs.flood_train_test_split(spark, odd_dir)
    balanced = model_jobs.balanced_flood_sample(spark, odd_dir)
    assert split.count() == balanced.count()
    assert set(r.split for r in split.select("split").distinct().collect()) <= {"train", "test"}
    labelled = model_jobs.flood_training_set(spark, odd_dir)
    assert balanced.where("label = 1").count() == labelled.where("label = 1").count()


def test_model_report_laws_and_reload(spark, odd_dir):
    report = model_jobs.flood_model_report(spark, odd_dir, max_iter=5).collect()
    per_label = {}
    for r in report:
        per_label.setdefault(r.label, []).append(r)
    for rows in per_label.values():
        assert sum(r.n for r in rows) == rows[0].class_count
        assert abs(sum(r.proportion for r in rows) - 1.0) < 1e-9
    check = model_jobs.flood_model_reload_check(spark, odd_dir, max_iter=5)
    assert check.where(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    test_rows = model_jobs.flood_train_test_split(spark, odd_dir).where("split = 'test'").count()
    assert check.count() == test_rows


def test_world_trend_is_chronological(spark, data_dir):
    years = [r.year for r in temperature_jobs.world_temperature_trend(spark, data_dir).collect()]
    assert years == sorted(years)
