"""Dashboard reports over the star schema.

Every report is a grouped aggregation over attributed facts (facts joined to
their session and that session's employee).  Each takes ``by``: extra leading
group keys, empty for the unfiltered dashboard and ``("filter_id",)`` when the
input rows were first matched to saved filter sets (see :func:`filtered`), so
one definition serves both.

Facts are reduced before they are attributed: requests to one row per
``(session_id, date, hour, model)``, tool events and errors likewise per
session and report key.  These partial aggregates (``n`` rows, summed
measures under the original column names) are what gets joined to session
owners, so the join moves far fewer rows than there are events and a very
busy session collapses map-side instead of skewing the join.  Reports then
add up the partials: counts are ``sum(n)``, means are sums over ``sum(n)``.

Money is summed as decimal and cast to double before any division; means of
integers are exact long sums divided by counts.  Sorting and ranking are
added only where the result is a top-k or an ordered list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DAY_NAMES
from usagelens.functions.coercion import pround, ratio
from usagelens.operators.star import DIMENSIONS, Star, attributed, prefixed_filters, with_filters

Keys = tuple[str, ...]


def _cost(col: str = "cost_usd") -> Column:
    return F.sum(col)


def _count() -> Column:
    """Number of facts behind partial rows (``sum(n)``)."""
    return F.sum("n")


def _rows() -> Column:
    return F.count(F.lit(1))


def _as_double(c: Column) -> Column:
    return c.cast("double")


def _ranked(df: DataFrame, order: list[Column], name: str = "seq", by: Keys = ()) -> DataFrame:
    """Number the rows of a small report result 1..n in ``order`` (within ``by``)."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


# Inputs ---------------------------------------------------------------------


REQUEST_KEYS = ("session_id", "date", "hour", "model")
TOOL_KEYS = ("session_id", "date", "tool_name", "event_type", "decision", "success")
ERROR_KEYS = ("session_id", "date", "model", "error_message", "status_code", "attempt")


def request_partials(api_requests: DataFrame) -> DataFrame:
    """Requests summed per ``(session_id, date, hour, model)``: ``n`` and measure sums."""
    return api_requests.groupBy(*REQUEST_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("cost_usd").alias("cost_usd"),
        F.sum("duration_ms").alias("duration_ms"),
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.sum("cache_read_tokens").alias("cache_read_tokens"),
        F.sum("cache_creation_tokens").alias("cache_creation_tokens"),
    )


def tool_partials(tool_events: DataFrame) -> DataFrame:
    """Tool events counted per session, date, tool, kind, decision and success."""
    return tool_events.groupBy(*TOOL_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration_ms").alias("duration_ms"),
        F.count("duration_ms").alias("timed"),
    )


def error_partials(api_errors: DataFrame) -> DataFrame:
    """Errors counted per session, date, model, message, status code and attempt."""
    return api_errors.groupBy(*ERROR_KEYS).agg(F.count(F.lit(1)).alias("n"))


def attributed_requests(star: Star) -> DataFrame:
    """Request partials with owner details and the session's duration and turns."""
    return attributed(request_partials(star.api_requests), star, extra=("duration_seconds", "num_turns"))


def attributed_errors(star: Star) -> DataFrame:
    """Error partials with owner details."""
    return attributed(error_partials(star.api_errors), star)


def attributed_tools(star: Star) -> DataFrame:
    """Tool-event partials with owner details."""
    return attributed(tool_partials(star.tool_events), star)


def filtered(rows: DataFrame, filters: DataFrame, honor: Keys, date_col: str = "date") -> DataFrame:
    """Rows matched to each saved filter set honoring only the ``honor`` dimensions."""
    return with_filters(rows, filters, honor, date_col)


# Overview, cost and tokens ----------------------------------------------------


def daily_metrics(requests: DataFrame, errors: DataFrame, by: Keys = ()) -> DataFrame:
    """Per date: cost, requests, input/output tokens, distinct users and sessions, errors.

    ``requests`` and ``errors`` are attributed partials; dates with errors
    only are absent.
    """
    req = requests.groupBy(*by, "date").agg(
        _cost().alias("_cost"),
        _count().cast("bigint").alias("total_requests"),
        F.sum("input_tokens").alias("total_input_tokens"),
        F.sum("output_tokens").alias("total_output_tokens"),
        F.countDistinct("user_email").alias("active_users"),
        F.countDistinct("session_id").alias("sessions"),
    )
    err = errors.groupBy(*by, "date").agg(_count().alias("_errors"))
    return req.join(err, [*by, "date"], "left").select(
        *by,
        "date",
        _as_double(F.col("_cost")).alias("total_cost"),
        "total_requests",
        "total_input_tokens",
        "total_output_tokens",
        "active_users",
        "sessions",
        F.coalesce(F.col("_errors"), F.lit(0)).cast("bigint").alias("total_errors"),
    )


def hourly_activity(requests: DataFrame, by: Keys = ()) -> DataFrame:
    """Request counts by weekday (0 is Sunday) and written hour."""
    dow = (F.dayofweek("date") - 1).cast("int")
    return requests.groupBy(*by, dow.alias("day_of_week"), F.col("hour").cast("int").alias("hour")).agg(
        _count().cast("bigint").alias("event_count")
    )


def activity_matrix(hourly: DataFrame, by: Keys = ()) -> DataFrame:
    """Weekday-by-hour matrix with all 24 hour columns ``h00``..``h23``; empty cells are 0."""
    pivoted = hourly.groupBy(*by, "day_of_week").pivot("hour", list(range(24))).agg(F.sum("event_count"))
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return pivoted.select(
        *by,
        "day_of_week",
        F.element_at(names, F.col("day_of_week") + 1).alias("day_name"),
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in range(24)],
    )


def model_breakdown(requests: DataFrame, by: Keys = ()) -> DataFrame:
    """Per model: requests, cost, mean cost and latency, token totals."""
    g = requests.groupBy(*by, "model").agg(
        _count().cast("bigint").alias("request_count"),
        _cost().alias("_cost"),
        F.sum("duration_ms").alias("_duration"),
        F.sum("input_tokens").alias("total_input_tokens"),
        F.sum("output_tokens").alias("total_output_tokens"),
        F.sum("cache_read_tokens").alias("total_cache_read"),
        F.sum("cache_creation_tokens").alias("total_cache_create"),
    )
    cost = _as_double(F.col("_cost"))
    return g.select(
        *by,
        "model",
        "request_count",
        cost.alias("total_cost"),
        (cost / F.col("request_count")).alias("avg_cost"),
        (_as_double(F.col("_duration")) / F.col("request_count")).alias("avg_duration_ms"),
        "total_input_tokens",
        "total_output_tokens",
        "total_cache_read",
        "total_cache_create",
    )


def model_kpis(requests: DataFrame, by: Keys = ()) -> DataFrame:
    """One row over the per-model breakdown; latency is the unweighted mean of model means."""
    return model_breakdown(requests, by).groupBy(*by).agg(
        F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.sum("request_count"), F.lit(0)).cast("bigint").alias("total_requests"),
        _rows().cast("bigint").alias("model_count"),
        F.avg("avg_duration_ms").alias("avg_latency_ms"),
    )


def _all_input() -> Column:
    return F.col("input_tokens") + F.col("cache_read_tokens") + F.col("cache_creation_tokens")


def token_efficiency(requests: DataFrame, by: Keys = ()) -> DataFrame:
    """Per model: token means, cache hit rate (1 place) and output/input ratio (2 places)."""
    g = requests.groupBy(*by, "model").agg(
        _count().alias("_n"),
        F.sum("input_tokens").alias("_in"),
        F.sum("output_tokens").alias("_out"),
        F.sum("cache_read_tokens").alias("total_cache_read"),
        F.sum("cache_creation_tokens").alias("_create"),
        F.sum(_all_input()).alias("total_all_input"),
    )

    def mean(c: str) -> Column:
        return _as_double(F.col(c)) / F.col("_n")

    return g.select(
        *by,
        "model",
        mean("_in").alias("avg_input"),
        mean("_out").alias("avg_output"),
        mean("total_cache_read").alias("avg_cache_read"),
        mean("_create").alias("avg_cache_create"),
        "total_cache_read",
        "total_all_input",
        pround(ratio(F.col("total_cache_read"), F.col("total_all_input")) * 100, 1).alias("cache_hit_rate"),
        pround(ratio(mean("_out"), mean("_in")), 2).alias("output_input_ratio"),
    )


def daily_cache_rate(requests: DataFrame, by: Keys = ()) -> DataFrame:
    """Per date: cache reads, all input tokens and the cache hit rate (1 place)."""
    g = requests.groupBy(*by, "date").agg(
        F.sum("cache_read_tokens").alias("total_cache_read"),
        F.sum(_all_input()).alias("total_all_input"),
    )
    return g.select(
        *by,
        "date",
        "total_cache_read",
        "total_all_input",
        pround(ratio(F.col("total_cache_read"), F.col("total_all_input")) * 100, 1).alias("cache_hit_rate"),
    )


def daily_cost_by_model(summary: DataFrame, by: Keys = ()) -> DataFrame:
    """Per date and model, read from the stored rollup (summed over practices)."""
    g = summary.groupBy(*by, "date", "model").agg(F.sum("total_cost").alias("_cost"))
    return g.select(*by, "date", "model", _as_double(F.col("_cost")).alias("cost"))


def date_range(api_requests: DataFrame) -> DataFrame:
    """First and last request date over all stored requests (the default date filter)."""
    return api_requests.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def distinct_models(api_requests: DataFrame) -> DataFrame:
    """The distinct stored models in code-point order, numbered from 1."""
    models = api_requests.select("model").distinct()
    return _ranked(models, [F.col("model")]).select("seq", "model")


def kpi_summary(star: Star, filters: DataFrame) -> DataFrame:
    """Headline KPIs per saved filter set, each measure honoring its own filters.

    Request measures honor date, practice, level and model; the error count
    honors the date only and counts every stored error; the mean session
    duration honors the start date (strictly before 23:59:59 on the last day)
    and the practice, over sessions of employees.  Requests are first reduced
    to one row per (date, practice, level, model, session) so the filter match
    runs on a small pre-aggregate.
    """
    pre = attributed_requests(star).select(
        "date", "practice", "level", "model", "session_id", "user_email",
        F.col("cost_usd").alias("_cost"), F.col("n").alias("_n"), F.col("duration_ms").alias("_duration"),
    )
    checked = prefixed_filters(filters)
    r = filtered(pre, checked, ("date", "practice", "level", "model")).groupBy("filter_id").agg(
        F.sum("_cost").alias("_cost"),
        F.sum("_n").alias("_n"),
        F.sum("_duration").alias("_duration"),
        F.countDistinct("session_id").alias("total_sessions"),
        F.countDistinct("user_email").alias("active_users"),
    )
    errors_by_date = star.api_errors.groupBy("date").agg(_rows().alias("_errors"))
    e = filtered(errors_by_date, checked, ("date",)).groupBy("filter_id").agg(F.sum("_errors").alias("_errors"))

    owners = star.owners().select("session_id", "practice", "start_time", "duration_seconds")
    s = with_filters(owners, checked, ("practice",))
    f_bounds = checked.select("filter_id", F.col("f_date_from").alias("_from"), F.col("f_date_to").alias("_to"))
    s = s.join(f_bounds, "filter_id")
    day_start = F.timestamp_seconds(F.unix_date(F.col("_from")).cast("bigint") * 86400)
    end_of_day = F.timestamp_seconds(F.unix_date(F.col("_to")).cast("bigint") * 86400 + 86399)
    from_ok = F.col("_from").isNull() | (F.col("start_time") >= day_start)
    to_ok = F.col("_to").isNull() | (F.col("start_time") < end_of_day)
    s = s.where(from_ok & to_ok).groupBy("filter_id").agg(F.avg("duration_seconds").alias("_session_avg"))

    base = checked.select("filter_id")
    out = base.join(r, "filter_id", "left").join(e, "filter_id", "left").join(s, "filter_id", "left")
    requests = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    errors = F.coalesce(F.col("_errors"), F.lit(0)).cast("bigint")
    total = errors + requests
    rate = F.when(total == 0, F.lit(0.0)).otherwise(pround(errors.cast("double") / total * 100, 2))
    return out.select(
        "filter_id",
        F.coalesce(_as_double(F.col("_cost")), F.lit(0.0)).alias("total_cost"),
        requests.alias("total_requests"),
        F.coalesce(F.col("total_sessions"), F.lit(0)).cast("bigint").alias("total_sessions"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("bigint").alias("active_users"),
        F.coalesce(_as_double(F.col("_duration")) / F.col("_n"), F.lit(0.0)).alias("avg_latency_ms"),
        rate.alias("error_rate"),
        errors.alias("total_errors"),
        F.coalesce(pround(F.col("_session_avg"), 1), F.lit(0.0)).alias("avg_session_duration"),
    )


def filtered_daily_metrics(star: Star, filters: DataFrame) -> DataFrame:
    """:func:`daily_metrics` per saved filter set; errors ignore the model filter."""
    checked = prefixed_filters(filters)
    req = filtered(attributed_requests(star), checked, ("date", "practice", "level", "model"))
    err = filtered(attributed_errors(star), checked, ("date", "practice", "level"))
    return daily_metrics(req, err, by=("filter_id",))


def filtered_costs(star: Star, filters: DataFrame) -> DataFrame:
    """Cost of each day and of each session among the requests that a saved filter set keeps.

    ``filter_id``, ``scope`` ('day' or 'session'), ``item`` (date or session_id) and ``total_cost``.
    """
    kept = filtered(attributed_requests(star), filters, DIMENSIONS)
    items = F.array(
        F.struct(F.lit("day").alias("scope"), F.date_format("date", "yyyy-MM-dd").alias("item")),
        F.struct(F.lit("session").alias("scope"), F.col("session_id").alias("item")),
    )
    costs = kept.select("filter_id", "cost_usd", F.inline(items)).groupBy("filter_id", "scope", "item")
    return costs.agg(_as_double(_cost()).alias("total_cost"))


def filtered_daily_series(star: Star, filters: DataFrame) -> DataFrame:
    """Daily cost and daily input plus output tokens of each saved filter set: ``filter_id, series, date, value``."""
    kept = filtered(attributed_requests(star), filters, DIMENSIONS)
    days = kept.groupBy("filter_id", "date").agg(
        _as_double(_cost()).alias("cost"), _as_double(F.sum(F.col("input_tokens") + F.col("output_tokens"))).alias("tokens")
    )
    series = F.array(*(F.struct(F.lit(name).alias("series"), F.col(name).alias("value")) for name in ("cost", "tokens")))
    return days.select("filter_id", "date", F.inline(series))


# Errors ---------------------------------------------------------------------


def error_breakdown(errors: DataFrame, by: Keys = ()) -> DataFrame:
    """Attributed errors counted by message, status code (NULL is a group) and model."""
    return errors.groupBy(*by, "error_message", "status_code", "model").agg(_count().cast("bigint").alias("count"))


def errors_by_type(breakdown: DataFrame, by: Keys = ()) -> DataFrame:
    """Counts by message, with the first 50 characters as a short label (cut after grouping)."""
    g = breakdown.groupBy(*by, "error_message").agg(F.sum("count").cast("bigint").alias("count"))
    return g.select(*by, "error_message", "count", F.substring("error_message", 1, 50).alias("error_short"))


def errors_by_status(breakdown: DataFrame, by: Keys = ()) -> DataFrame:
    """Counts by status code, leaving out errors without one ('undefined' stays)."""
    return (
        breakdown.where(F.col("status_code").isNotNull())
        .groupBy(*by, "status_code")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def error_rate_by_model(breakdown: DataFrame, api_requests: DataFrame, by: Keys = ()) -> DataFrame:
    """Per model: error count, all stored requests of that model (no filter), error rate.

    The rate is NULL for a model without requests.
    """
    e = breakdown.groupBy(*by, "model").agg(F.sum("count").cast("bigint").alias("count"))
    r = api_requests.groupBy("model").agg(_rows().alias("requests"))
    j = e.join(r, "model", "left")
    rate = pround(F.col("count").cast("double") / (F.col("count") + F.col("requests")) * 100, 2)
    return j.select(
        *by, "model", "count", "requests", F.when(F.col("requests").isNotNull(), rate).alias("error_rate")
    )


def retry_distribution(api_errors: DataFrame, by: Keys = ()) -> DataFrame:
    """Errors per attempt number, numbered in numeric order; the attempt as decimal text."""
    g = api_errors.groupBy(*by, "attempt").agg(_rows().alias("count"))
    ranked = _ranked(g, [F.col("attempt")], by=by)
    return ranked.select(*by, "seq", F.col("attempt").cast("string").alias("attempt"), "count")


def active_dates(api_requests: DataFrame, api_errors: DataFrame) -> DataFrame:
    """Distinct dates with any stored request or error; quiet days are not filled in."""
    return api_requests.select("date").union(api_errors.select("date")).distinct()


def error_rate_over_time(api_requests: DataFrame, api_errors: DataFrame, by: Keys = ()) -> DataFrame:
    """Per active date: errors, requests and errors / (errors + requests) x 100 (2 places)."""
    e = api_errors.groupBy(*by, "date").agg(_rows().alias("error_count"))
    r = api_requests.groupBy(*by, "date").agg(_rows().alias("request_count"))
    j = e.join(r, [*by, "date"], "full")
    errors = F.coalesce(F.col("error_count"), F.lit(0)).cast("bigint")
    requests = F.coalesce(F.col("request_count"), F.lit(0)).cast("bigint")
    return j.select(
        *by,
        "date",
        errors.alias("error_count"),
        requests.alias("request_count"),
        pround(errors.cast("double") / (errors + requests) * 100, 2).alias("error_rate"),
    )


# Tools ----------------------------------------------------------------------


def tool_usage(tools: DataFrame, by: Keys = ()) -> DataFrame:
    """Per tool: decisions (accepted, rejected), results (succeeded, failed), rates, mean duration.

    Only exactly 'accept'/'reject' count as accepted/rejected and only success
    1/0 as succeeded/failed, but every decision and result enters its total.
    """
    is_decision = F.col("event_type") == "tool_decision"
    is_result = F.col("event_type") == "tool_result"

    def n_if(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))

    g = tools.groupBy(*by, "tool_name").agg(
        n_if(is_decision).alias("total_decisions"),
        n_if(is_decision & (F.col("decision") == "accept")).alias("accepted"),
        n_if(is_decision & (F.col("decision") == "reject")).alias("rejected"),
        n_if(is_result).alias("total_results"),
        n_if(is_result & (F.col("success") == 1)).alias("succeeded"),
        n_if(is_result & (F.col("success") == 0)).alias("failed"),
        F.sum(F.when(is_result, F.col("duration_ms"))).alias("_duration"),
        F.coalesce(F.sum(F.when(is_result, F.col("timed"))), F.lit(0)).alias("_timed"),
    )
    return g.select(
        *by,
        "tool_name",
        F.col("total_decisions").cast("bigint"),
        F.col("accepted").cast("bigint"),
        F.col("rejected").cast("bigint"),
        pround(ratio(F.col("accepted"), F.col("total_decisions")) * 100, 1).alias("accept_rate"),
        F.col("total_results").cast("bigint"),
        F.col("succeeded").cast("bigint"),
        F.col("failed").cast("bigint"),
        pround(ratio(F.col("succeeded"), F.col("total_results")) * 100, 1).alias("success_rate"),
        F.when(F.col("_timed") > 0, _as_double(F.col("_duration")) / F.col("_timed")).alias("avg_duration_ms"),
    )


def tool_details(usage: DataFrame) -> DataFrame:
    """The tool table as displayed: mean duration rounded to whole milliseconds (NULL kept)."""
    return usage.withColumn("avg_duration_ms", pround(F.col("avg_duration_ms"), 0))


def tool_kpis(usage: DataFrame, by: Keys = ()) -> DataFrame:
    """One row: total decisions and results, pooled accept and success percentages (unrounded)."""
    g = usage.groupBy(*by).agg(
        F.coalesce(F.sum("total_decisions"), F.lit(0)).cast("bigint").alias("total_decisions"),
        F.coalesce(F.sum("total_results"), F.lit(0)).cast("bigint").alias("total_results"),
        F.coalesce(F.sum("accepted"), F.lit(0)).alias("_acc"),
        F.coalesce(F.sum("succeeded"), F.lit(0)).alias("_ok"),
    )
    return g.select(
        *by,
        "total_decisions",
        "total_results",
        (_as_double(F.col("_acc")) / F.greatest(F.col("total_decisions"), F.lit(1)) * 100).alias("accept_rate"),
        (_as_double(F.col("_ok")) / F.greatest(F.col("total_results"), F.lit(1)) * 100).alias("success_rate"),
    )


def tool_mix_by_practice(tools: DataFrame, by: Keys = ()) -> DataFrame:
    """Decision counts per owner practice and tool (result rows do not count)."""
    decisions = tools.where(F.col("event_type") == "tool_decision")
    return decisions.groupBy(*by, "practice", "tool_name").agg(_count().cast("bigint").alias("cnt"))


def top_tools(usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-decided tools, ties to the smaller name; ranked from 1."""
    top = usage.orderBy(F.desc("total_decisions"), F.asc("tool_name")).limit(k)
    return _ranked(top, [F.desc("total_decisions"), F.asc("tool_name")], "rank").select(
        "rank", "tool_name", "total_decisions"
    )


def tool_mix_top_tools(mix: DataFrame, usage: DataFrame, k: int = 8) -> DataFrame:
    """Practice-by-tool counts restricted to the overall top ``k`` tools by decisions.

    The top-k side has at most ``k`` rows, so broadcasting it is safe.
    """
    top = top_tools(usage, k).select("tool_name")
    return mix.join(F.broadcast(top), "tool_name", "left_semi").select("practice", "tool_name", "cnt")


def tool_mix_matrix(top_mix: DataFrame, k: int = 8) -> DataFrame:
    """The top-tools mix on a full practice-by-tool grid, missing pairs 0; there are at most ``k`` tools."""
    tools = F.broadcast(top_mix.select("tool_name").distinct().limit(k))
    grid = top_mix.select("practice").distinct().crossJoin(tools).withColumn("cnt", F.lit(0).cast("bigint"))
    counted = grid.unionByName(top_mix.select("practice", "tool_name", F.col("cnt").cast("bigint")))
    return counted.groupBy("practice", "tool_name").agg(F.sum("cnt").alias("cnt"))


def _ordered_tools(usage: DataFrame, where: Column, order: list[Column], value: str) -> DataFrame:
    rows = usage.where(where).select("tool_name", value)
    return _ranked(rows, order).select("seq", "tool_name", value)


def tools_by_accept_rate(usage: DataFrame) -> DataFrame:
    return _ordered_tools(
        usage, F.col("total_decisions") > 0, [F.asc("accept_rate"), F.asc("tool_name")], "accept_rate"
    )


def tools_by_success_rate(usage: DataFrame) -> DataFrame:
    return _ordered_tools(
        usage, F.col("total_results") > 0, [F.asc("success_rate"), F.asc("tool_name")], "success_rate"
    )


def tools_by_duration(usage: DataFrame) -> DataFrame:
    return _ordered_tools(
        usage,
        F.col("avg_duration_ms").isNotNull(),
        [F.desc("avg_duration_ms"), F.asc("tool_name")],
        "avg_duration_ms",
    )


# Teams, users and sessions ----------------------------------------------------


def practice_comparison(requests: DataFrame, by: Keys = ()) -> DataFrame:
    """Per practice: cost, sessions, users, requests, request-weighted session duration, cost per user."""
    g = requests.groupBy(*by, "practice").agg(
        _cost().alias("_cost"),
        F.countDistinct("session_id").alias("total_sessions"),
        F.countDistinct("user_email").alias("active_users"),
        _count().cast("bigint").alias("total_requests"),
        F.sum(F.col("duration_seconds") * F.col("n")).alias("_weighted_duration"),
    )
    cost = _as_double(F.col("_cost"))
    return g.select(
        *by,
        "practice",
        cost.alias("total_cost"),
        "total_sessions",
        "active_users",
        "total_requests",
        (F.col("_weighted_duration") / F.col("total_requests")).alias("avg_session_duration"),
        pround(ratio(cost, F.col("active_users")), 2).alias("avg_cost_per_user"),
    )


def practice_details(comparison: DataFrame) -> DataFrame:
    """The practice table as displayed: cost to cents, session duration to whole seconds."""
    return comparison.withColumn("total_cost", pround(F.col("total_cost"), 2)).withColumn(
        "avg_session_duration", pround(F.col("avg_session_duration"), 0)
    )


def team_kpis(comparison: DataFrame, by: Keys = ()) -> DataFrame:
    """One row: practices, and sums of users, sessions and cost."""
    return comparison.groupBy(*by).agg(
        _rows().cast("bigint").alias("practice_count"),
        F.coalesce(F.sum("active_users"), F.lit(0)).cast("bigint").alias("total_users"),
        F.coalesce(F.sum("total_sessions"), F.lit(0)).cast("bigint").alias("total_sessions"),
        F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_cost"),
    )


def level_analysis(requests: DataFrame, by: Keys = ()) -> DataFrame:
    """Per level text and number: cost, users, sessions, requests, cost per user."""
    g = requests.groupBy(*by, "level", "level_numeric").agg(
        _cost().alias("_cost"),
        F.countDistinct("user_email").alias("active_users"),
        F.countDistinct("session_id").alias("total_sessions"),
        _count().cast("bigint").alias("total_requests"),
    )
    cost = _as_double(F.col("_cost"))
    return g.select(
        *by,
        "level",
        "level_numeric",
        cost.alias("total_cost"),
        "active_users",
        "total_sessions",
        "total_requests",
        pround(ratio(cost, F.col("active_users")), 2).alias("avg_cost_per_user"),
    )


def geo_distribution(requests: DataFrame, by: Keys = ()) -> DataFrame:
    """Per location: distinct users and sessions, cost."""
    g = requests.groupBy(*by, "location").agg(
        F.countDistinct("user_email").alias("users"),
        F.countDistinct("session_id").alias("sessions"),
        _cost().alias("_cost"),
    )
    return g.select(*by, "location", "users", "sessions", _as_double(F.col("_cost")).alias("total_cost"))


def user_leaderboard(requests: DataFrame, by: Keys = ()) -> DataFrame:
    """Per user with directory details: cost, sessions, requests, cost per session (4 places)."""
    g = requests.groupBy(*by, "user_email", "full_name", "practice", "level", "location").agg(
        _cost().alias("_cost"),
        F.countDistinct("session_id").alias("total_sessions"),
        _count().cast("bigint").alias("total_requests"),
    )
    cost = _as_double(F.col("_cost"))
    return g.select(
        *by,
        F.col("user_email").alias("email"),
        "full_name",
        "practice",
        "level",
        "location",
        cost.alias("total_cost"),
        "total_sessions",
        "total_requests",
        pround(ratio(cost, F.col("total_sessions")), 4).alias("avg_cost_per_session"),
    )


def _top_users(leaderboard: DataFrame, k: int) -> DataFrame:
    order = [F.desc("total_cost"), F.asc("email")]
    return _ranked(leaderboard.orderBy(*order).limit(k), order, "rank")


def top_users_by_cost(leaderboard: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` costliest users (ties to the smaller email), rank 1 the costliest."""
    return _top_users(leaderboard, k).select("rank", "email", "full_name", "total_cost")


def leaderboard_table(leaderboard: DataFrame, k: int = 30) -> DataFrame:
    """The displayed top-``k`` leaderboard without emails, cost to cents."""
    return _top_users(leaderboard, k).select(
        "rank",
        "full_name",
        "practice",
        "level",
        "location",
        pround(F.col("total_cost"), 2).alias("total_cost"),
        "total_sessions",
        "total_requests",
        "avg_cost_per_session",
    )


def session_cost_stats(requests: DataFrame, by: Keys = ()) -> DataFrame:
    """Per session with attributed requests: owner, practice, first request date, cost,
    and the whole session's duration and turns."""
    g = requests.groupBy(*by, "session_id", "user_email", "practice", "duration_seconds", "num_turns").agg(
        F.min("date").alias("start_date"), _cost().alias("_cost")
    )
    return g.select(
        *by,
        "session_id",
        "user_email",
        "practice",
        "start_date",
        _as_double(F.col("_cost")).alias("total_cost"),
        "duration_seconds",
        "num_turns",
    )


def distinct_practices(employees: DataFrame) -> DataFrame:
    """Practices of all employees, active or not, in code-point order."""
    p = employees.select("practice").distinct()
    return _ranked(p, [F.col("practice")]).select("seq", "practice")


def distinct_levels(employees: DataFrame) -> DataFrame:
    """Levels of all employees in numeric order (L2 before L10), then by text."""
    lv = employees.select("level", "level_numeric").distinct()
    return _ranked(lv, [F.col("level_numeric"), F.col("level")]).select("seq", "level", "level_numeric")


def share_of_total(models: DataFrame, geo: DataFrame, status: DataFrame) -> DataFrame:
    """Each group's percentage of its breakdown total (cost by model, cost by location,
    errors by status); NULL when the breakdown's total is 0."""
    parts = [
        models.select(F.lit("cost_by_model").alias("breakdown"), F.col("model").alias("label"), F.col("total_cost").alias("value")),
        geo.select(F.lit("cost_by_location").alias("breakdown"), F.col("location").alias("label"), F.col("total_cost").alias("value")),
        status.select(F.lit("errors_by_status").alias("breakdown"), F.col("status_code").alias("label"), F.col("count").cast("double").alias("value")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    total = F.sum("value").over(Window.partitionBy("breakdown"))
    return rows.select(
        "breakdown", "label", "value", F.when(total != 0, F.col("value") / total * 100).alias("share_pct")
    )


__all__ = [name for name in dir() if not name.startswith("_")]


def weekly_cost_by_practice(daily: DataFrame) -> DataFrame:
    """The daily rollup by ISO week (Monday to Sunday; a week's year is its Thursday's) and practice."""
    weekly = daily.groupBy(F.to_date(F.date_trunc("week", "date")).alias("week_start"), "practice").agg(
        F.sum("total_cost").cast("double").alias("total_cost"), F.sum("total_requests").alias("total_requests")
    )
    return weekly.select(
        "week_start",
        F.year(F.date_add("week_start", 3)).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "practice", "total_cost", "total_requests",
    )


def client_mix(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Sessions and their requests by the client values of the session; a value not reported is a group of its own.

    Requests are counted per session before the join, so a busy session is one row there.
    """
    per_session = requests.groupBy("session_id").agg(F.count("*").alias("requests"))
    return sessions.join(per_session, "session_id", "left").groupBy("terminal_type", "os_type", "service_version").agg(
        F.count("*").alias("sessions"), F.coalesce(F.sum("requests"), F.lit(0)).alias("requests")
    )


def session_prompt_stats(prompts: DataFrame) -> DataFrame:
    """Prompts of each session and the exact quartiles of their lengths."""
    length = "prompt_length"
    return prompts.groupBy("session_id").agg(
        F.count("*").alias("prompts"),
        F.min(length).alias("min_length"),
        F.percentile(length, 0.25).alias("q1_length"),
        F.percentile(length, 0.5).alias("median_length"),
        F.percentile(length, 0.75).alias("q3_length"),
        F.max(length).alias("max_length"),
        F.avg(length).alias("avg_length"),
    )


def user_retention(sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Active users by cohort (a user's first active week) and whole weeks since then."""
    known = sessions.join(employees.select(F.col("email").alias("user_email")), "user_email", "left_semi")
    week = F.to_date(F.date_trunc("week", "start_time"))
    active = known.where("start_time is not null").select("user_email", week.alias("week")).distinct()
    first = active.groupBy("user_email").agg(F.min("week").alias("cohort_week"))
    offset = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    weeks = active.join(first, "user_email").groupBy("cohort_week", offset).agg(F.count("*").alias("active_users"))
    sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    share = F.col("active_users") / F.col("cohort_size") * 100
    return weeks.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active_users", "cohort_size", share.alias("retention_pct")
    )
