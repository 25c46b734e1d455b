"""Models are scored on held-out June legs."""

from contrail.operators import models
from contrail.sources.tables import flights


def test_late_classifier_beats_chance_on_june(spark, sf001):
    r = models.late_classifier(flights(spark, sf001)).first()
    assert r.n_train > 0 and r.n_test > 0
    assert r.auc >= 0.55
    assert 0.0 < r.base_rate < 1.0


def test_delay_regression_beats_the_mean_on_june(spark, sf001):
    r = models.arrival_delay_regression(flights(spark, sf001)).first()
    assert r.n_train > 0 and r.n_test > 0
    assert r.rmse < r.rmse_mean


def test_no_task_reads_more_training_rows_when_files_grow(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "TASK_ROWS", 500)
    rows, n = models._training_rows(flights(spark, sf001).select("AIRLINE_ID").coalesce(1))
    assert n == rows.count()
    assert max(rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()) <= 600
    rows.unpersist()
