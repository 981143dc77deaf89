"""Learned reports: held-out accuracy, calibration and sanity of clusters."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sellerlens import datasets
from sellerlens.plans import reports
from sellerlens.sources.tables import RawTables


def auc(labels, scores) -> float:
    """Area under the ROC curve from the rank-sum statistic."""
    r = pd.Series(scores).rank().to_numpy()
    y = pd.Series(labels).to_numpy().astype(bool)
    n1, n0 = y.sum(), (~y).sum()
    return (r[y].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.fixture(scope="module")
def outcomes(spark, sf001):
    o = RawTables(spark, sf001).market_orders.distinct()
    return o.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).cast("int").alias("late"),
        F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp")).alias("wait"),
    ).toPandas()


def _window(frame, start, end):
    ts = frame.order_purchase_timestamp
    return frame[(ts >= start) & (ts < end) & frame.wait.notna()]


def test_late_delivery_risk_is_ranked_and_calibrated(spark, sf001, outcomes):
    risk = datasets.late_delivery_risk(spark, sf001).toPandas()
    scored = _window(outcomes, "2018-07-01", "2018-09-01")
    assert sorted(risk.order_id) == sorted(scored.order_id)
    m = risk.merge(scored, on="order_id")
    assert m.p_late.between(0, 1).all()
    assert auc(m.late, m.p_late) >= 0.60
    assert abs(m.p_late.mean() - m.late.mean()) <= 0.05


def test_delivery_days_forecast_beats_the_mean(spark, sf001, outcomes):
    pred = datasets.delivery_days_forecast(spark, sf001).toPandas()
    delivered = outcomes[outcomes.order_status == "delivered"]
    train = delivered[(delivered.order_purchase_timestamp < "2018-07-01") & delivered.wait.notna()]
    test = _window(delivered, "2018-07-01", "2018-09-01")
    m = pred.merge(test, on="order_id")
    assert len(m) == len(test) == len(pred)
    baseline = (test.wait - train.wait.mean()).abs().mean()
    assert (m.pred_days - m.wait).abs().mean() <= 0.85 * baseline


def test_segments_cover_every_person(spark, sf001):
    t = RawTables(spark, sf001)
    seg = datasets.customer_segments(spark, sf001).toPandas()
    rfm = reports.customer_rfm(t.market_orders, t.order_items, t.customers, datasets.AS_OF).toPandas()
    assert sorted(seg.customer_unique_id) == sorted(rfm.customer_unique_id)
    assert set(seg.segment) == {0, 1, 2, 3}
    means = seg.groupby("segment").monetary.apply(lambda s: s.astype(float).mean())
    assert means.is_monotonic_increasing


def test_segments_are_nearest_centre_assignments(spark, sf001):
    """Recompute the scaled log features and check each person sits nearest its own segment centre."""
    import numpy as np

    seg = datasets.customer_segments(spark, sf001).toPandas()
    x = np.column_stack(
        [
            np.log1p(seg.recency_days.clip(lower=0).astype(float)),
            np.log1p(seg.frequency.astype(float)),
            np.log1p(seg.monetary.astype(float)),
        ]
    )
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = seg.segment.to_numpy()
    centres = np.stack([x[labels == k].mean(axis=0) for k in sorted(set(labels))])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == np.searchsorted(sorted(set(labels)), labels)).mean() >= 0.99
