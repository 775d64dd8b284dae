"""Every dashboard report for every saved filter set, in one run.

Each report honors its own subset of the filters (date, practice, level,
model), as the dashboard applies them; for example the tool reports ignore
the model filter and the error-rate timeline honors the date only.  Rows are
matched to the filter sets after they are aggregated, grouped by ``filter_id``
plus the report's keys, and melted into one long table:

``filter_id, report, item, metric, value``

where ``item`` holds the report's group keys as a JSON array of texts, and each
numeric measure becomes one row (flags count as 0 and 1).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators import reports as R
from usagelens.operators import statistics
from usagelens.operators.star import Star, prefixed_filters

ALL = ("date", "practice", "level", "model")
BY = ("filter_id",)
NUMERIC = ("long", "integer", "double", "decimal", "boolean")


def _melt(report: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """A row for each measure of each row of a report; ``keys`` tell the rows of a filter set apart."""
    measures = [f.name for f in df.schema if f.name not in (*BY, *keys) and f.dataType.typeName() in NUMERIC]
    item = F.to_json(F.array(*(F.col(k).cast("string") for k in keys)).cast("array<string>"), {"ignoreNullFields": "false"})
    wide = df.select("filter_id", item.alias("item"), *(F.col(m).cast("double").alias(m) for m in measures))
    long = wide.unpivot(["filter_id", "item"], measures, "metric", "value")
    return long.select("filter_id", F.lit(report).alias("report"), "item", "metric", "value")


def dashboard_snapshot(star: Star, requests: DataFrame, errors: DataFrame, tools: DataFrame, filters: DataFrame) -> DataFrame:
    """All reports for all filter sets as ``filter_id, report, item, metric, value``.

    ``requests``, ``errors`` and ``tools`` are the attributed partial counts of
    ``star``, which all reports share.
    """
    filters = prefixed_filters(filters)

    def kept(rows: DataFrame, *honored: str) -> DataFrame:
        return R.filtered(rows, filters, honored)

    selected = kept(requests, *ALL)
    # Series that statistics go over several times are computed once.
    daily = R.daily_metrics(selected, kept(errors, "date", "practice", "level"), by=BY).checkpoint()
    sessions = R.session_cost_stats(selected, by=BY).checkpoint()
    practices = R.practice_comparison(kept(requests, "date", "model"), by=BY)
    usage = R.tool_usage(kept(tools, "date", "practice", "level"), by=BY)
    breakdown = R.error_breakdown(kept(errors, "date", "practice", "model"), by=BY)
    attempts = star.api_errors.groupBy("date", "attempt").agg(F.count("*").alias("count"))
    attempts = kept(attempts, "date").groupBy("filter_id", "attempt").agg(F.sum("count").alias("count"))

    def anomalies(series: DataFrame, key: str) -> DataFrame:
        return statistics.flag_anomalies(series.select("filter_id", key, "total_cost"), "total_cost", by=BY, daily=key == "date").drop("total_cost")

    tokens = F.col("total_input_tokens") + F.col("total_output_tokens")
    values = F.array(
        F.struct(F.lit("cost").alias("series"), F.col("total_cost").cast("double").alias("value")),
        F.struct(F.lit("tokens").alias("series"), tokens.cast("double").alias("value")),
    )
    by_series = ("filter_id", "series")
    trends = statistics.linear_trend(daily.select("filter_id", "date", F.inline(values)), "value", by=by_series)

    parts = [
        ("kpi_summary", R.kpi_summary(star, filters), []),
        ("daily_metrics", daily, ["date"]),
        ("hourly_activity", R.hourly_activity(kept(requests, "date", "practice", "level"), by=BY), ["day_of_week", "hour"]),
        ("model_breakdown", R.model_breakdown(selected, by=BY), ["model"]),
        ("model_kpis", R.model_kpis(selected, by=BY), []),
        ("token_efficiency", R.token_efficiency(selected, by=BY), ["model"]),
        ("daily_cache_rate", R.daily_cache_rate(selected, by=BY), ["date"]),
        (
            "daily_cost_by_model",
            R.daily_cost_by_model(kept(star.daily_cost_summary, "date", "practice", "model"), by=BY),
            ["date", "model"],
        ),
        ("tool_usage", usage, ["tool_name"]),
        ("tool_kpis", R.tool_kpis(usage, by=BY), []),
        ("tool_mix_by_practice", R.tool_mix_by_practice(kept(tools, "date"), by=BY), ["practice", "tool_name"]),
        ("practice_comparison", practices, ["practice"]),
        ("team_kpis", R.team_kpis(practices, by=BY), []),
        ("level_analysis", R.level_analysis(kept(requests, "date", "practice", "model"), by=BY), ["level", "level_numeric"]),
        ("geo_distribution", R.geo_distribution(kept(requests, "date", "practice"), by=BY), ["location"]),
        ("user_leaderboard", R.user_leaderboard(selected, by=BY), ["email"]),
        ("session_cost_stats", sessions, ["session_id"]),
        ("error_breakdown", breakdown, ["error_message", "status_code", "model"]),
        ("errors_by_type", R.errors_by_type(breakdown, by=BY), ["error_message"]),
        ("errors_by_status", R.errors_by_status(breakdown, by=BY), ["status_code"]),
        ("error_rate_by_model", R.error_rate_by_model(breakdown, star.api_requests, by=BY), ["model"]),
        ("error_rate_over_time", kept(R.error_rate_over_time(star.api_requests, star.api_errors), "date"), ["date"]),
        ("retry_distribution", attempts, ["attempt"]),
        ("daily_cost_anomalies", anomalies(daily, "date"), ["date"]),
        ("session_cost_anomalies", anomalies(sessions, "session_id"), ["session_id"]),
        ("forecasts", statistics.forecast(trends, by=by_series).drop("h"), ["series", "date"]),
    ]
    return reduce(DataFrame.unionByName, [_melt(*part) for part in parts])
