"""The query catalog: every job as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables ``log_lines``,
``directory_rows`` and ``report_filters`` (one parquet dataset each).  Each
function reads the inputs whole, runs the job and returns its result as a
DataFrame; nothing is collected.  Within one Spark session the decoded,
validated events and the star tables derived from a folder are computed
once and persisted, because every report fans out from them.

Jobs that store tables write under a fresh folder inside the session's
``spark.checkpoint.dir`` (shared storage on a cluster).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import STAR_TABLES
from usagelens.operators import blocklist, clusters, dimensions, facts, reports, statistics, validate
from usagelens.operators.star import apply_filters as match_filters
from usagelens.operators.star import enrich_facts as attribute_requests
from usagelens.operators.turns import prompt_turns as rebuild_turns
from usagelens.plans import dashboard, incremental, reconciliation
from usagelens.plans.ingestion import (
    Ingestion,
    events_per_type as count_events_per_type,
    ingest,
    ingestion_report as report_ingestion,
    rejection_sample as sample_rejections,
    run_batch,
    run_outputs,
    validate_lines,
)
from usagelens.sources import directory, filters, logs
from usagelens.operators.star import Star
from usagelens.session import configured, storage_root
from usagelens.sources.warehouse import Warehouse, new_run_folder

APPEND_CUT = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)

_LOCK = threading.RLock()
_INGESTIONS: dict[tuple, Ingestion] = {}
_ATTRIBUTED: dict[tuple, DataFrame] = {}
_STORED: dict[tuple, Star] = {}


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_log_lines(configured(spark), _table(data_dir, "log_lines"))


def directory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.read_directory_rows(configured(spark), _table(data_dir, "directory_rows"))


def report_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.read_report_filters(configured(spark), _table(data_dir, "report_filters"))


def ingestion(spark: SparkSession, data_dir: str) -> Ingestion:
    """The batch ingestion of a folder, computed once per session and persisted."""
    key = _key(spark, data_dir)
    with _LOCK:
        found = _INGESTIONS.get(key)
        if found is None:
            found = ingest(log_lines(spark, data_dir), directory_rows(spark, data_dir))
            _INGESTIONS[key] = found
        return found


def _star(spark, data_dir) -> Star:
    return stored_star(spark, data_dir)


def stored_star(spark: SparkSession, data_dir: str) -> Star:
    """The folder's star schema as stored: ingested, published once per session to a
    warehouse under the checkpoint folder and read back with explicit schemas.

    It isn't cached: a report reads only the columns it needs from the stored files."""
    key = _key(configured(spark), data_dir)
    with _LOCK:
        found = _STORED.get(key)
        if found is None:
            warehouse, version = _publish(spark, data_dir)
            found = warehouse.star(version)
            # The stored copy serves from now on; the computed tables need not stay cached.
            ingestion(spark, data_dir).star.unpersist()
            _STORED[key] = found
        return found


def _key(spark, data_dir):
    """What results are kept by: the session, the folder, and the input files that it holds now."""
    tables = (log_lines(spark, data_dir), directory_rows(spark, data_dir))
    files = tuple(sorted(name for table in tables for name in table.inputFiles()))
    return (spark.sparkContext.applicationId, id(spark), data_dir.rstrip("/"), hash(files))


def warehouse_of(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse of a folder's tables, under the checkpoint folder; the same in every session."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return Warehouse(spark, f"{storage_root(spark)}/usagelens/warehouse-{name}")


def _publish(spark: SparkSession, data_dir: str) -> tuple[Warehouse, str]:
    """Publish a new version of all tables of a folder."""
    ing = ingestion(spark, data_dir)
    warehouse = warehouse_of(spark, data_dir)
    return warehouse, warehouse.publish(ing.star, ing.session_meta, run_outputs(ing))


def _attributed_cached(spark, data_dir, kind: str, build) -> DataFrame:
    """Attributed partial aggregates, persisted once per folder: every report starts from them."""
    key = (*_key(spark, data_dir), kind)
    with _LOCK:
        found = _ATTRIBUTED.get(key)
        if found is None:
            found = build(_star(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
            _ATTRIBUTED[key] = found
        return found


def _decoded(spark, data_dir):
    return logs.decode_event_messages(logs.explode_log_events(logs.parse_log_batches(log_lines(spark, data_dir))))


# Scans and decoding ------------------------------------------------------------


def read_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_log_batches(log_lines(spark, data_dir))


def explode_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = logs.explode_log_events(logs.parse_log_batches(log_lines(spark, data_dir)))
    return events.select("line_id", "position", "event_id", "message")


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded events, with the keys of both maps in order."""
    attributes, resource = (
        F.map_from_entries(F.sort_array(F.map_entries(name))).alias(name) for name in ("attributes", "resource")
    )
    return _decoded(spark, data_dir).select("line_id", "position", "event_id", "body", attributes, resource, "scope_version")


def read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = directory.read_employees(directory_rows(spark, data_dir))
    return rows.select("row_id", *directory.EMPLOYEE_FIELDS)


def coerce_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.coerce_attributes(_decoded(spark, data_dir))


def derive_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = validate.derive_event_time(_decoded(spark, data_dir))
    return timed.where(F.col("raw_timestamp").isNotNull()).select(
        "line_id",
        "position",
        F.col("raw_timestamp").alias("raw"),
        F.col("timestamp_valid").alias("valid"),
        "timestamp",
        "date",
        "hour",
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion(spark, data_dir).validated.select(
        "line_id", "position", "event_id", "body", "event_kind", "rejection_reason"
    )


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = validate.route_events(ingestion(spark, data_dir).validated)
    return routed.select("line_id", "position", "event_id", "target_table")


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.dedup_events(validate.route_events(ingestion(spark, data_dir).validated))


def session_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    meta = ingestion(spark, data_dir).session_meta
    return meta.select(
        "line_id",
        "position",
        "session_id",
        "user_email",
        "timestamp",
        "terminal_type",
        "organization_id",
        "os_type",
        "host_arch",
        "os_version",
        "service_version",
    )


# Stored tables -----------------------------------------------------------------


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).api_requests


def tool_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.tool_decision_rows(ingestion(spark, data_dir).validated).drop("arrived_at")


def tool_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.tool_result_rows(ingestion(spark, data_dir).validated).drop("arrived_at")


def tool_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).tool_events


def user_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).user_prompts


def api_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).api_errors


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.clean_employees(directory.read_employees(directory_rows(spark, data_dir)))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).sessions


def enrich_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_requests(_star(spark, data_dir))


def daily_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).daily_cost_summary


def apply_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_filters(attribute_requests(_star(spark, data_dir)), report_filters(spark, data_dir))


def orphan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _star(spark, data_dir)
    all_facts = [star.api_requests, star.tool_events, star.user_prompts, star.api_errors]
    return dimensions.orphan_sessions(star.sessions, star.employees, all_facts)


# Run report ----------------------------------------------------------------------


def ingestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ingestion(ingestion(spark, data_dir))


def events_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_events_per_type(ingestion(spark, data_dir))


def rejection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_rejections(ingestion(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every line and event of each landed file; the rest goes to a quarantine table.

    Spark takes the decoded events of :func:`ingestion` where the session has them; nothing more is cached.
    """
    lines = log_lines(spark, data_dir)
    return reconciliation.reconcile(lines, validate_lines(lines), new_run_folder(spark, "reconciliation"))


# Storage jobs --------------------------------------------------------------------


def _row_counts(warehouse: Warehouse, version: str, with_dates: bool) -> DataFrame:
    parts = []
    for name in STAR_TABLES:
        df = warehouse.read(name, version)
        if with_dates and "date" in df.columns:
            agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.min("date").alias("min_date"), F.max("date").alias("max_date"))
        else:
            agg = df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.lit(None).cast("date").alias("min_date"),
                F.lit(None).cast("date").alias("max_date"),
            )
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"), "min_date", "max_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if with_dates else out.drop("min_date", "max_date")


def run_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the folder into its warehouse (tables, rejected events, run report), replacing
    what an earlier run published; one row count per stored table."""
    return _row_counts(*_publish(spark, data_dir), with_dates=False)


def write_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a full refresh of the folder's tables and read it back with explicit schemas."""
    return _row_counts(*_publish(spark, data_dir), with_dates=True)


def _two_step_load(spark: SparkSession, data_dir: str, cut: dt.datetime = APPEND_CUT) -> Warehouse:
    lines = log_lines(spark, data_dir)
    before = lines.where(F.col("arrived_at") < F.lit(cut))
    after = lines.where(F.col("arrived_at") >= F.lit(cut))
    warehouse = Warehouse(spark, new_run_folder(spark, "append"))
    run_batch(warehouse, before, directory_rows(spark, data_dir))
    incremental.load_increment(warehouse, after)
    incremental.load_increment(warehouse, after)  # a replay adds nothing
    return warehouse


def stored_facts(warehouse: Warehouse) -> DataFrame:
    """Every stored fact row as ``fact_table, event_id, session_id, timestamp``."""
    out = None
    for name in ("api_requests", "tool_events", "user_prompts", "api_errors"):
        part = warehouse.read(name).select(F.lit(name).alias("fact_table"), "event_id", "session_id", "timestamp")
        out = part if out is None else out.unionByName(part)
    return out


def append_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines before the cut, append the rest twice; the stored facts equal one full load."""
    return stored_facts(_two_step_load(spark, data_dir))


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rollup after the incremental loads refreshed only the dates they touched."""
    return _two_step_load(spark, data_dir).read("daily_cost_summary")


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the directory exports one file at a time, upserting by email."""
    warehouse = Warehouse(spark, new_run_folder(spark, "employees"))
    incremental.initialize(warehouse, None)
    return incremental.upsert_employee_exports(warehouse, directory_rows(spark, data_dir))


# Reports ---------------------------------------------------------------------------


def _requests(spark, data_dir):
    return _attributed_cached(spark, data_dir, "requests", reports.attributed_requests)


def _errors(spark, data_dir):
    return _attributed_cached(spark, data_dir, "errors", reports.attributed_errors)


def _tools(spark, data_dir):
    return _attributed_cached(spark, data_dir, "tools", reports.attributed_tools)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(_star(spark, data_dir), report_filters(spark, data_dir))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_metrics(_requests(spark, data_dir), _errors(spark, data_dir))


def filtered_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filtered_daily_metrics(_star(spark, data_dir), report_filters(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_activity(_requests(spark, data_dir))


def activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.activity_matrix(reports.hourly_activity(_requests(spark, data_dir)))


def model_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_breakdown(_requests(spark, data_dir))


def token_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.token_efficiency(_requests(spark, data_dir))


def daily_cache_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_cache_rate(_requests(spark, data_dir))


def daily_cost_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_cost_by_model(_star(spark, data_dir).daily_cost_summary)


def weekly_cost_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and requests per ISO week and practice, from the daily rollup."""
    return reports.weekly_cost_by_practice(_star(spark, data_dir).daily_cost_summary)


def client_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and requests by terminal type, operating system and client version."""
    star = _star(spark, data_dir)
    return reports.client_mix(star.sessions, star.api_requests)


def session_prompt_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of prompts and distribution of their lengths in each session."""
    return reports.session_prompt_stats(_star(spark, data_dir).user_prompts)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each starting week come back in later weeks."""
    star = _star(spark, data_dir)
    return reports.user_retention(star.sessions, star.employees)


def prompt_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every prompt set off in requests, cost, tool use, errors and time."""
    return rebuild_turns(_star(spark, data_dir))


def user_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Users grouped by what their sessions cost, how busy they are and which tools they use."""
    return clusters.user_clusters(clusters.user_features(_requests(spark, data_dir), _tools(spark, data_dir)), k)


def model_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_kpis(_requests(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.date_range(_star(spark, data_dir).api_requests)


def distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_models(_star(spark, data_dir).api_requests)


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.error_breakdown(_errors(spark, data_dir))


def errors_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.errors_by_type(reports.error_breakdown(_errors(spark, data_dir)))


def errors_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.errors_by_status(reports.error_breakdown(_errors(spark, data_dir)))


def error_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _star(spark, data_dir)
    return reports.error_rate_by_model(reports.error_breakdown(_errors(spark, data_dir)), star.api_requests)


def retry_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retry_distribution(_star(spark, data_dir).api_errors)


def active_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _star(spark, data_dir)
    return reports.active_dates(star.api_requests, star.api_errors)


def error_rate_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _star(spark, data_dir)
    return reports.error_rate_over_time(star.api_requests, star.api_errors)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    req = _requests(spark, data_dir)
    status = reports.errors_by_status(reports.error_breakdown(_errors(spark, data_dir)))
    return reports.share_of_total(reports.model_breakdown(req), reports.geo_distribution(req), status)


def tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tool_usage(_tools(spark, data_dir))


def tool_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tool_details(reports.tool_usage(_tools(spark, data_dir)))


def tool_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tool_kpis(reports.tool_usage(_tools(spark, data_dir)))


def tool_mix_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tool_mix_by_practice(_tools(spark, data_dir))


def tool_mix_top_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    tools = _tools(spark, data_dir)
    return reports.tool_mix_top_tools(reports.tool_mix_by_practice(tools), reports.tool_usage(tools))


def tool_mix_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tool_mix_matrix(tool_mix_top_tools(spark, data_dir))


def top_tools(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_tools(reports.tool_usage(_tools(spark, data_dir)), k)


def tools_by_accept_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tools_by_accept_rate(reports.tool_usage(_tools(spark, data_dir)))


def tools_by_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tools_by_success_rate(reports.tool_usage(_tools(spark, data_dir)))


def tools_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tools_by_duration(reports.tool_usage(_tools(spark, data_dir)))


def practice_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.practice_comparison(_requests(spark, data_dir))


def practice_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.practice_details(reports.practice_comparison(_requests(spark, data_dir)))


def team_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_kpis(reports.practice_comparison(_requests(spark, data_dir)))


def level_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_analysis(_requests(spark, data_dir))


def geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_distribution(_requests(spark, data_dir))


def user_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_leaderboard(_requests(spark, data_dir))


def top_users_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_users_by_cost(reports.user_leaderboard(_requests(spark, data_dir)))


def leaderboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leaderboard_table(reports.user_leaderboard(_requests(spark, data_dir)))


def session_cost_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_cost_stats(_requests(spark, data_dir))


def distinct_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_practices(clean_employees(spark, data_dir))


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_levels(clean_employees(spark, data_dir))


# Statistics ------------------------------------------------------------------------


def _daily(spark, data_dir):
    return daily_metrics(spark, data_dir)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    series = _daily(spark, data_dir).select("date", "total_cost")
    return statistics.moving_average(series, "total_cost")


def modified_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    series = _daily(spark, data_dir).select("date", "total_cost")
    return statistics.modified_zscore(series, "total_cost", daily=True).select("date", "total_cost", "zscore")


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    series = session_cost_stats(spark, data_dir).select("session_id", "total_cost")
    return statistics.iqr_outliers(series, "total_cost").select("session_id", "total_cost", "q1", "q3", "is_outlier")


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    series = daily_cost_by_model(spark, data_dir)
    return statistics.flag_anomalies(series, "cost", by=("model",), daily=True).select(
        "model", "date", "cost", "zscore", "is_anomaly"
    )


def daily_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    series = _daily(spark, data_dir).select("date", "total_cost", "total_requests", "active_users")
    return statistics.flag_anomalies(series, "total_cost", daily=True).select(
        "date", "total_cost", "total_requests", "active_users", "is_anomaly"
    )


def session_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = session_cost_stats(spark, data_dir).withColumn("duration_minutes", F.col("duration_seconds") / 60)
    flagged = statistics.flag_anomalies(stats, "total_cost")
    return flagged.select(
        "session_id",
        "user_email",
        "practice",
        "start_date",
        "total_cost",
        "duration_seconds",
        "num_turns",
        "duration_minutes",
        "is_anomaly",
    )


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    days = statistics.anomaly_counts(daily_cost_anomalies(spark, data_dir), "days")
    sess = statistics.anomaly_counts(session_cost_anomalies(spark, data_dir), "sessions")
    return days.unionByName(sess)


def _trend_series(spark, data_dir):
    d = _daily(spark, data_dir)
    cost = d.select(F.lit("cost").alias("series"), "date", F.col("total_cost").cast("double").alias("value"))
    tokens = d.select(
        F.lit("tokens").alias("series"),
        "date",
        (F.col("total_input_tokens") + F.col("total_output_tokens")).cast("double").alias("value"),
    )
    return cost.unionByName(tokens)


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    trend = statistics.linear_trend(_trend_series(spark, data_dir), "value", by=("series",))
    return trend.select("series", "n", "slope", "intercept", "residual_std")


def _series_forecast(spark, data_dir, series: str) -> DataFrame:
    trend = statistics.linear_trend(_trend_series(spark, data_dir), "value", by=("series",))
    return statistics.forecast(trend.where(F.col("series") == series)).select("h", "date", "forecast", "lower", "upper")


def cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series_forecast(spark, data_dir, "cost")


def token_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series_forecast(spark, data_dir, "tokens")


def model_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    trend = statistics.linear_trend(daily_cost_by_model(spark, data_dir), "cost", by=("model",))
    return statistics.forecast(trend, by=("model",)).select("model", "h", "date", "forecast", "lower", "upper")


def filtered_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost anomalies among days and among sessions for every saved filter set."""
    costs = reports.filtered_costs(_star(spark, data_dir), report_filters(spark, data_dir))
    flagged = statistics.flag_anomalies(costs, "total_cost", by=("filter_id", "scope"))
    return flagged.select("filter_id", "scope", "item", "total_cost", "is_anomaly")


def filtered_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day cost and token forecasts for every saved filter set."""
    by = ("filter_id", "series")
    series = reports.filtered_daily_series(_star(spark, data_dir), report_filters(spark, data_dir))
    trend = statistics.linear_trend(series, "value", by=by)
    return statistics.forecast(trend, by=by).select(*by, "h", "date", "forecast", "lower", "upper")


def approx_session_cost_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.approx_quantiles(session_cost_stats(spark, data_dir), "total_cost")


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard report for every saved filter set, as one long table."""
    partials = [part(spark, data_dir) for part in (_requests, _errors, _tools)]
    return dashboard.dashboard_snapshot(_star(spark, data_dir), *partials, report_filters(spark, data_dir))


def url_blocklist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages and hosts that each rule and each list of the blocklist would block."""
    pages, rules = (configured(spark).read.parquet(_table(data_dir, name)) for name in ("pages", "url_blocklist"))
    return blocklist.url_blocklist_report(pages, rules)
