"""Series statistics: moving average, anomaly flags, linear trend and forecast.

Each operator takes optional ``by`` columns, so one call handles one series
per model (or user, ...) on a cluster; with no ``by`` the whole input is one
series.  Group statistics are computed with aggregations and joined back to
the rows, so rows are never gathered into one task by a window.  The only
windows used are ordered row windows within a series (the moving average and
the row position of the trend), which are per-day rows.

Medians and quartiles are exact, interpolated linearly at 0-based position
``(n - 1) p`` (so the median of an even count is the mean of the two middle
values).  Three methods give the same numbers:

* series with a value a day (``daily``), which are short however much data there
  is: one aggregation that sorts a series' values;
* groups of any size (``by`` columns, e.g. the sessions of each saved filter
  set): :func:`grouped_quantiles`;
* one global series of any size (e.g. every session): :func:`exact_quantiles`,
  which counts the distinct values once and selects from these counts, without
  gathering a large series in one task.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import (
    FORECAST_BAND_SIGMAS,
    FORECAST_DAYS,
    FORECAST_MIN_ROWS,
    IQR_MULTIPLIER,
    MOVING_AVERAGE_ROWS,
    ZSCORE_CONSTANT,
    ZSCORE_THRESHOLD,
)

Keys = tuple[str, ...]
_ALL = "_series_key"

#: Ranges that a series is parted into at once, and the distinct values of a range that one task may rank.
BUCKETS = 200
RANKED_AT_ONCE = 1_000_000


def _counted(df: DataFrame, value: Column) -> DataFrame:
    """The distinct numbers ``_v`` of a column and how often each occurs, ``_c``."""
    numbers = df.select(value.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    return numbers.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))


def exact_quantiles(
    values: DataFrame, value: str, probs: list[float], buckets: int = BUCKETS, ranked_at_once: int = RANKED_AT_ONCE
) -> tuple[int, list]:
    """Exact quantiles of one numeric column, interpolated at 0-based position ``(n - 1) p``.

    Returns ``(n, [q for p in probs])`` (``None`` values when ``n`` is 0).
    Up to ``ranked_at_once`` distinct values are ranked by one task.  Beyond, a mergeable sketch (``percentile_approx``) proposes ``buckets`` split
    points, every value is counted into its bucket (binary search on the
    splits), and only the buckets holding the wanted ranks are ranked exactly,
    one window partition per bucket.  A bucket that is still large is split
    again.  Repeated values are counted once per distinct value, so a value held
    by a third of all rows is one row.
    """
    counted = _counted(values, F.col(value)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _quantiles(counted, probs, buckets, ranked_at_once)
    finally:
        counted.unpersist()


def _quantiles(
    counted: DataFrame, probs: list[float], buckets: int = BUCKETS, ranked_at_once: int = RANKED_AT_ONCE
) -> tuple[int, list]:
    n, distinct = counted.agg(F.sum("_c"), F.count(F.lit(1))).first()
    if not n:
        return 0, [None for _ in probs]
    places = [(n - 1) * p for p in probs]
    ranks = sorted({rank for x in places for rank in (math.floor(x), math.ceil(x))})
    if distinct <= ranked_at_once:
        so_far = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        upto = counted.select("_v", F.sum("_c").over(so_far).alias("_upto"))
        at = dict(zip(ranks, upto.agg(*(F.min(F.when(F.col("_upto") > rank, F.col("_v"))) for rank in ranks)).first()))
    else:
        at = _at_ranks(counted, ranks, buckets, ranked_at_once)
    return n, [at[math.floor(x)] + (x - math.floor(x)) * (at[math.ceil(x)] - at[math.floor(x)]) for x in places]


def _at_ranks(counted: DataFrame, ranks: list[int], buckets: int, ranked_at_once: int = RANKED_AT_ONCE) -> dict[int, float]:
    """The value at each 0-based rank of the counted values."""
    from pyspark.ml.feature import Bucketizer

    fractions = [i / buckets for i in range(1, buckets)]
    splits = counted.agg(F.percentile_approx("_v", fractions, buckets * 10)).first()[0]
    finite = sorted({x for x in splits if math.isfinite(x)})
    binned = Bucketizer(splits=[-math.inf, *finite, math.inf], inputCol="_v", outputCol="_b").transform(counted)
    sizes = binned.groupBy("_b").agg(F.sum("_c").alias("values"), F.count(F.lit(1)).alias("distinct"))
    found: dict[int, float] = {}
    targets, before = [], 0
    for size in sorted(sizes.collect()):
        inside = [rank for rank in ranks if before <= rank < before + size["values"]]
        if inside and size["distinct"] > ranked_at_once:
            part = binned.where(F.col("_b") == size["_b"]).select("_v", "_c")
            within = _at_ranks(part, [rank - before for rank in inside], buckets, ranked_at_once)
            found |= {before + rank: v for rank, v in within.items()}
        else:
            targets += [(size["_b"], before, rank) for rank in inside]
        before += size["values"]
    if targets:
        wanted = counted.sparkSession.createDataFrame(targets, "_b double, _before long, _rank long")
        so_far = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        near = binned.where(F.col("_b").isin(sorted({b for b, _, _ in targets}))).withColumn("_upto", F.sum("_c").over(so_far))
        offset = F.col("_rank") - F.col("_before")
        hits = near.join(F.broadcast(wanted), "_b").where((F.col("_upto") > offset) & (F.col("_upto") - F.col("_c") <= offset))
        found |= {r["_rank"]: r["_v"] for r in hits.select("_rank", "_v").collect()}
    return found


def _global_stats(df: DataFrame, value: str, zscore: bool, quartiles: bool) -> dict:
    """Median, MAD and quartiles of one whole series by exact distributed selection."""
    counted = _counted(df, F.col(value)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, q = _quantiles(counted, [0.5] + ([0.25, 0.75] if quartiles else []))
        stats = {"_median": q[0]}
        if quartiles:
            stats["q1"], stats["q3"] = q[1], q[2]
        if zscore:
            distance = F.abs(F.col("_v") - F.lit(q[0]))
            stats["_mad"] = _quantiles(counted.groupBy(distance.alias("_v")).agg(F.sum("_c").alias("_c")), [0.5])[1][0] if n else None
        return stats
    finally:
        counted.unpersist()


def _with_literals(df: DataFrame, stats: dict) -> DataFrame:
    return df.select("*", *[F.lit(v).cast("double").alias(k) for k, v in stats.items()])


def _group(df: DataFrame, by: Keys) -> tuple[DataFrame, list[str]]:
    """``df`` with a group key: the ``by`` columns, or one constant key for a single series."""
    if by:
        return df, list(by)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _attach(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-series statistics back to the rows of each series.

    For a single series the statistics are one row, so they are broadcast.
    """
    side = F.broadcast(stats) if keys == [_ALL] else stats
    return df.join(side, keys, "left")


def moving_average(
    series: DataFrame, value: str, order: str = "date", by: Keys = (), rows: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Trailing mean over this row and up to ``rows - 1`` rows before it (rows, not days)."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(rows - 1), 0)
    return series.withColumn("moving_avg", F.avg(F.col(value)).over(w))


def grouped_quantiles(df: DataFrame, value: str, keys: list[str], probs: list[float], splits: int = 200) -> DataFrame:
    """Exact quantiles of each group, however many values it has: the keys and an array ``_q``.

    A sketch parts each group's distinct values into about ``splits`` ranges;
    values are ranked within their range, on top of the counts of the ranges
    before it.
    """
    counted = df.select(*keys, F.col(value).cast("double").alias("_v")).where("_v is not null")
    counted = counted.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    fractions = [i / splits for i in range(1, splits)]
    groups = counted.groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx("_v", fractions, 10 * splits)).alias("_splits"), F.sum("_c").alias("_n")
    )
    ranged = counted.join(groups, keys).withColumn("_range", F.size(F.filter("_splits", lambda s: s < F.col("_v"))))
    ranged = ranged.drop("_splits")
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("_c").alias("_in_range"))
    ranges = ranges.select(*keys, "_range", F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.join(ranges, [*keys, "_range"]).withColumn("_upto", F.col("_before") + F.sum("_c").over(so_far))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_c")), F.col("_v")))

    places = [(F.col("_n") - 1) * F.lit(p) for p in probs]
    found = ranked.groupBy(*keys, "_n").agg(
        *(at(F.floor(place)).alias(f"_low{i}") for i, place in enumerate(places)),
        *(at(F.ceil(place)).alias(f"_high{i}") for i, place in enumerate(places)),
    )
    between = [
        F.col(f"_low{i}") + (place - F.floor(place)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))
        for i, place in enumerate(places)
    ]
    return found.select(*keys, F.array(*between).alias("_q"))


def _daily_stats(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Median, quartiles and median absolute deviation of short series: one sorted array each."""

    def at(values: Column, p: float) -> Column:
        place = (F.size(values) - 1) * F.lit(p)
        low, high = (F.get(values, end(place).cast("int")) for end in (F.floor, F.ceil))
        return low + (place - F.floor(place)) * (high - low)

    number = F.col(value).cast("double")
    values = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.when(~F.isnan(number), number))).alias("_vs"))
    found = values.select(*keys, "_vs", *(at(F.col("_vs"), p).alias(name) for p, name in ((0.5, "_median"), (0.25, "q1"), (0.75, "q3"))))
    away = F.sort_array(F.transform("_vs", lambda v: F.abs(v - F.col("_median"))))
    return found.withColumn("_vs", away).select(*keys, "_median", at(F.col("_vs"), 0.5).alias("_mad"), "q1", "q3")


def _grouped_stats(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """The same for series of any size."""
    q = F.col("_q")
    found = grouped_quantiles(df, value, keys, [0.5, 0.25, 0.75]).select(*keys, q[0].alias("_median"), q[1].alias("q1"), q[2].alias("q3"))
    dev = _attach(df.select(*keys, value), found, keys).select(*keys, F.abs(F.col(value) - F.col("_median")).alias("_dev"))
    mad = grouped_quantiles(dev, "_dev", keys, [0.5]).select(*keys, q[0].alias("_mad"))
    return found.join(mad, keys)


def _with_stats(series: DataFrame, value: str, by: Keys, daily: bool, zscore: bool = True, quartiles: bool = True) -> DataFrame:
    """The rows with ``_median``, ``_mad``, ``q1`` and ``q3`` of their series."""
    if not by and not daily:
        return _with_literals(series, _global_stats(series, value, zscore, quartiles))
    df, keys = _group(series, by)
    stats = (_daily_stats if daily else _grouped_stats)(df, value, keys)
    return _attach(df, stats, keys).drop(_ALL)


def _zscore(value: str) -> Column:
    z = F.lit(ZSCORE_CONSTANT) * (F.col(value) - F.col("_median")) / F.col("_mad")
    return F.when(F.col("_mad") == 0, F.lit(0.0)).otherwise(z)


def modified_zscore(series: DataFrame, value: str, by: Keys = (), daily: bool = False) -> DataFrame:
    """Add ``zscore = 0.6745 (x - median) / MAD``; 0 everywhere when MAD is 0."""
    out = _with_stats(series, value, by, daily, quartiles=False).withColumn("zscore", _zscore(value))
    return out.drop("_median", "_mad", "q1", "q3")


def _outside_fences(value: str) -> Column:
    iqr = F.col("q3") - F.col("q1")
    low = F.col("q1") - F.lit(IQR_MULTIPLIER) * iqr
    high = F.col("q3") + F.lit(IQR_MULTIPLIER) * iqr
    return (F.col(value) < low) | (F.col(value) > high)


def iqr_outliers(series: DataFrame, value: str, by: Keys = (), daily: bool = False) -> DataFrame:
    """Add ``q1, q3`` and ``is_outlier``: strictly outside ``[q1 - 1.5 iqr, q3 + 1.5 iqr]``."""
    out = _with_stats(series, value, by, daily, zscore=False)
    return out.withColumn("is_outlier", _outside_fences(value)).drop("_median", "_mad")


def flag_anomalies(series: DataFrame, value: str, by: Keys = (), daily: bool = False) -> DataFrame:
    """Add ``zscore`` and ``is_anomaly``: |z| > 3.5 or outside the IQR fences, both tails."""
    out = _with_stats(series, value, by, daily)
    z = _zscore(value)
    flagged = (F.abs(z) > F.lit(ZSCORE_THRESHOLD)) | _outside_fences(value)
    return out.withColumn("zscore", z).withColumn("is_anomaly", flagged).drop("_median", "_mad", "q1", "q3")


def anomaly_counts(flagged: DataFrame, scope: str) -> DataFrame:
    """One row: ``scope``, rows analyzed, rows flagged, and the flagged percentage."""
    g = flagged.agg(F.count(F.lit(1)).alias("analyzed"), F.count_if("is_anomaly").alias("flagged"))
    return g.select(
        F.lit(scope).alias("scope"),
        F.col("analyzed").cast("bigint"),
        F.col("flagged").cast("bigint"),
        F.when(F.col("analyzed") > 0, F.col("flagged") / F.col("analyzed") * 100).alias("pct_flagged"),
    )


def linear_trend(series: DataFrame, value: str, order: str = "date", by: Keys = ()) -> DataFrame:
    """Least-squares line of the raw values on the 0-based row position, per series.

    One row per series with at least 2 rows: ``n, slope, intercept,
    residual_std`` (sample deviation, divisor n - 1, of the residuals), plus
    ``last_date``, the series' last ``order`` value.  Missing days are
    compressed because x is the row position.
    """
    w = Window.partitionBy(*by).orderBy(order)
    positioned = series.select(
        *by, F.col(order), F.col(value).cast("double").alias("_y"), (F.row_number().over(w) - 1).cast("double").alias("_x")
    )
    g = positioned.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"),
        F.regr_syy("_y", "_x").alias("_syy"),
        F.regr_sxy("_y", "_x").alias("_sxy"),
        F.regr_sxx("_y", "_x").alias("_sxx"),
        F.max(order).alias("last_date"),
    )
    sse = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    return g.where(F.col("n") >= 2).select(
        *by,
        F.col("n").cast("bigint"),
        "slope",
        "intercept",
        F.sqrt(sse / (F.col("n") - 1)).alias("residual_std"),
        "last_date",
    )


def forecast(
    trend: DataFrame,
    by: Keys = (),
    days: int = FORECAST_DAYS,
    sigmas: float = FORECAST_BAND_SIGMAS,
    min_rows: int = FORECAST_MIN_ROWS,
) -> DataFrame:
    """``days`` future points per series with at least ``min_rows`` rows.

    ``forecast = slope (n - 1 + h) + intercept`` on consecutive dates after
    the last one; the band is +/- ``sigmas`` residual deviations and only
    ``lower`` is floored at 0.
    """
    ready = trend.where(F.col("n") >= min_rows)
    steps = ready.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("h"))
    f = F.col("slope") * (F.col("n") - 1 + F.col("h")) + F.col("intercept")
    band = F.lit(sigmas) * F.col("residual_std")
    return steps.select(
        *by,
        F.col("h").cast("int").alias("h"),
        F.date_add("last_date", F.col("h")).alias("date"),
        f.alias("forecast"),
        F.greatest(F.lit(0.0), f - band).alias("lower"),
        (f + band).alias("upper"),
    )


def approx_quantiles(
    values: DataFrame, value: str, probs: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles for very many values, with the exact count ``n``.

    ``percentile_approx`` returns input values whose rank is within
    ``n / accuracy`` of the target, from a mergeable sketch (bounded memory
    per task, partial aggregation before the shuffle).
    """
    g = values.agg(
        F.percentile_approx(value, list(probs), accuracy).alias("_q"), F.count(F.lit(1)).alias("n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"), F.col("_q").alias("value"))
    return g.select(F.inline(pairs), F.col("n").cast("bigint").alias("n")).select(
        F.col("quantile").cast("double"), F.col("value").cast("double"), "n"
    )
