"""Series statistics against NumPy and pandas on series built here."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from usagelens.operators import statistics as S

D0 = dt.date(2026, 10, 1)


def series(spark, values, model=None, gap_every=None):
    rows = []
    day = 0
    for i, v in enumerate(values):
        if gap_every and i and i % gap_every == 0:
            day += 1
        rows.append((model, D0 + dt.timedelta(days=day), float(v)))
        day += 1
    return spark.createDataFrame(rows, "model string, date date, value double")


def zscores(spark, values):
    out = S.modified_zscore(series(spark, values), "value").orderBy("date")
    return [r.zscore for r in out.collect()]


def test_zscore_cases(spark):
    assert all(abs(z) < 3.5 for z in zscores(spark, [10, 10.1, 9.9, 10.2, 9.8, 10, 10.1]))
    assert zscores(spark, [10, 11, 9, 10.5, 9.5, 10.2, 9.8, 100])[-1] > 3.5
    assert zscores(spark, [5, 5, 5, 5]) == [0.0] * 4


def test_zscore_matches_pandas(spark):
    values = [3.0, 7.0, 1.0, 9.0, 4.0, 4.0, 12.0, 2.5]
    s = pd.Series(values)
    med = s.median()
    mad = (s - med).abs().median()
    want = list(0.6745 * (s - med) / mad)
    assert zscores(spark, values) == pytest.approx(want)


def test_flags_iqr_only_when_mad_is_zero(spark):
    flagged = S.flag_anomalies(series(spark, [10] * 50 + [1000]), "value").orderBy("date").collect()
    assert [r.is_anomaly for r in flagged] == [False] * 50 + [True]


def test_normal_draws_rarely_flagged(spark):
    values = np.random.default_rng(42).normal(100, 1, 100)
    flagged = S.flag_anomalies(series(spark, values), "value").where("is_anomaly").count()
    assert flagged <= 2


def test_iqr_matches_numpy_linear_quantiles(spark):
    values = [1.0, 2.0, 2.0, 3.0, 4.0, 50.0, 5.0, 6.0]
    out = S.iqr_outliers(series(spark, values), "value").collect()
    q1, q3 = np.quantile(values, [0.25, 0.75])
    assert out[0].q1 == pytest.approx(q1) and out[0].q3 == pytest.approx(q3)
    iqr = q3 - q1
    want = sorted(v for v in values if v < q1 - 1.5 * iqr or v > q3 + 1.5 * iqr)
    assert sorted(r.value for r in out if r.is_outlier) == want


def test_per_group_statistics_are_independent(spark):
    a = series(spark, [10] * 9 + [100], model="a")
    b = series(spark, [1, 2, 3, 4, 5, 6, 7, 8, 9, 10], model="b")
    flagged = S.flag_anomalies(a.unionByName(b), "value", by=("model",))
    got = {(r.model, r.value) for r in flagged.where("is_anomaly").collect()}
    assert got == {("a", 100.0)}
    single = S.flag_anomalies(series(spark, [7], model="c"), "value", by=("model",)).first()
    assert single.is_anomaly is False


def test_daily_series_give_the_same_flags_as_series_of_any_size(spark):
    r = np.random.default_rng(8)
    rows = [(m, D0 + dt.timedelta(days=k), v) for m in "abc" for k, v in enumerate([*r.exponential(5, 40).tolist(), 200.0, None])]
    table = spark.createDataFrame(rows + [("d", D0, None)], "model string, date date, value double")
    for by in ((), ("model",)):
        daily, any_size = (S.flag_anomalies(table, "value", by=by, daily=d).orderBy("model", "date").collect() for d in (True, False))
        assert [r.is_anomaly for r in daily] == [r.is_anomaly for r in any_size] and any(r.is_anomaly for r in daily)
        assert [r.zscore for r in daily] == pytest.approx([r.zscore for r in any_size])


def test_moving_average_rows(spark):
    out = S.moving_average(series(spark, range(20), gap_every=3), "value").orderBy("date").collect()
    avgs = [r.moving_avg for r in out]
    assert avgs[9] == pytest.approx(6.0) and avgs[0] == 0.0
    assert avgs == pytest.approx(list(pd.Series(range(20), dtype=float).rolling(7, min_periods=1).mean()))
    first = S.moving_average(series(spark, [1, 2, 3]), "value").orderBy("date").collect()
    assert first[0].moving_avg == 1.0 and all(r.moving_avg is not None for r in first)


def test_trend_exact_line_and_sample_residuals(spark):
    t = S.linear_trend(series(spark, [2 * x + 5 for x in range(30)]), "value").first()
    assert t.slope == pytest.approx(2, abs=1e-10) and t.intercept == pytest.approx(5, abs=1e-10)
    values = [1, 3, 2, 5, 4, 6, 5, 8, 7, 9]
    t = S.linear_trend(series(spark, values, gap_every=4), "value").first()
    slope, intercept = np.polyfit(np.arange(10), values, 1)
    resid = np.array(values) - (slope * np.arange(10) + intercept)
    assert t.slope == pytest.approx(slope) and t.intercept == pytest.approx(intercept)
    assert t.residual_std == pytest.approx(np.std(resid, ddof=1))


def test_forecast_dates_band_and_minimum(spark):
    falling = series(spark, [70, 60, 50, 40, 30, 20, 10, 0], gap_every=3)
    f = S.forecast(S.linear_trend(falling, "value")).orderBy("h").collect()
    assert len(f) == 7 and f[0].forecast == pytest.approx(-10) and f[0].lower == 0.0
    last = falling.agg(F.max("date")).first()[0]
    assert [r.date for r in f] == [last + dt.timedelta(days=h) for h in range(1, 8)]
    assert all(r.lower <= max(r.forecast, 0) <= r.upper or r.forecast < 0 for r in f)
    short = series(spark, [70, 60, 50, 40, 30, 20, 10])
    assert S.forecast(S.linear_trend(short, "value")).count() == 0
    noisy = series(spark, np.random.default_rng(7).normal(50, 5, 20))
    band = S.forecast(S.linear_trend(noisy, "value")).collect()
    assert all(r.lower <= r.forecast <= r.upper for r in band)


def test_approx_quantiles_rank_bound(spark):
    values = np.random.default_rng(3).exponential(2.0, 5000)
    df = spark.createDataFrame([(float(v),) for v in values], "total_cost double")
    out = S.approx_quantiles(df, "total_cost").collect()
    ordered = np.sort(values)
    n = len(values)
    for r in out:
        assert r.n == n
        ranks = np.nonzero(ordered == r.value)[0] + 1
        assert len(ranks) and min(abs(ranks - r.quantile * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("buckets", [4, 16, 4096])
def test_exact_quantiles_match_numpy(spark, buckets):
    rng = np.random.default_rng(11)
    values = list(rng.exponential(3.0, 3000).round(3)) + [7.5] * 1500 + list(rng.integers(0, 5, 500).astype(float))
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    for ranked_at_once in (10, S.RANKED_AT_ONCE):
        n, got = S.exact_quantiles(df, "x", probs, buckets, ranked_at_once)
        assert n == len(values)
        assert got == pytest.approx(list(np.quantile(values, probs)), rel=1e-12, abs=1e-12)
    empty = spark.createDataFrame([], "x double")
    assert S.exact_quantiles(empty, "x", [0.5]) == (0, [None])
    one = spark.createDataFrame([(2.5,)], "x double")
    assert S.exact_quantiles(one, "x", [0.25, 0.75], buckets=buckets) == (1, [2.5, 2.5])


def test_large_ranges_are_split_again(spark):
    values = [(i * 7919 % 1000) ** 2 / 7 for i in range(1000)] + [5.0] * 500
    counted = S._counted(spark.createDataFrame([(v,) for v in values], "v double"), F.col("v"))
    ranks = [0, 3, 499, 700, 1499]
    found = S._at_ranks(counted, ranks, buckets=4, ranked_at_once=20)
    assert found == {rank: sorted(values)[rank] for rank in ranks}
