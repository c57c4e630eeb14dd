"""The whole run shares its steps with the reports."""

from __future__ import annotations

from tillwise.operators import features as FE
from tillwise.plans import reports
from tillwise.plans.analysis import analysis_run


def test_features_are_built_once(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    customers = reports.customer_segments(spark, data_dir).count()
    built, build = [], FE.customer_features
    monkeypatch.setattr(FE, "customer_features", lambda *a, **kw: built.append(a) or build(*a, **kw))
    rows = {r.output: r.row_count for r in analysis_run(spark, data_dir).collect()}
    assert rows["customer_features"] == rows["customer_segments"] == customers
    assert not built
