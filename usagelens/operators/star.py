"""The star schema bundle, attribution joins, the daily rollup and saved filters."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.operators.dimensions import session_owners


@dataclass(frozen=True)
class Star:
    """The seven stored tables as DataFrames."""

    api_requests: DataFrame
    tool_events: DataFrame
    user_prompts: DataFrame
    api_errors: DataFrame
    employees: DataFrame
    sessions: DataFrame
    daily_cost_summary: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def names(self) -> list[str]:
        return [f.name for f in fields(self)]

    def owners(self) -> DataFrame:
        """Sessions attributed to an employee (inner joins; orphans excluded)."""
        return session_owners(self.sessions, self.employees)

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> "Star":
        """Keep every table cached: many reports fan out from the same tables."""
        return Star(**{n: self.table(n).persist(level) for n in self.names()})

    def unpersist(self) -> None:
        for n in self.names():
            self.table(n).unpersist()


OWNER_COLUMNS = ("user_email", "full_name", "practice", "level", "level_numeric", "location")


def attributed(fact: DataFrame, star: Star, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows joined to their session and that session's employee (inner joins).

    Rows of unknown sessions or of users outside the directory are left out.
    The planner picks the join strategy: ``sessions`` grows with the data, so
    it is never forced into a broadcast.
    """
    owners = star.owners().select("session_id", *OWNER_COLUMNS, *extra)
    return fact.join(owners, "session_id", "inner")


def enrich_facts(star: Star) -> DataFrame:
    """Attributed requests: every ``api_requests`` column plus the owner's details."""
    cols = star.api_requests.columns
    return attributed(star.api_requests, star).select(*cols, *OWNER_COLUMNS)


def daily_cost_summary(enriched_requests: DataFrame) -> DataFrame:
    """Attributed request cost, counts and tokens by ``date, model, practice``.

    Accepts attributed request rows or partial aggregates of them (with an
    ``n`` column counting the rows behind each).  The cost sum is exact
    (decimal); the mean duration is the exact long sum divided by the count,
    so it does not depend on partitioning.
    """
    count = F.sum("n") if "n" in enriched_requests.columns else F.count(F.lit(1))
    grouped = enriched_requests.groupBy("date", "model", "practice").agg(
        F.sum("cost_usd").cast("decimal(28,6)").alias("total_cost"),
        count.cast("bigint").alias("total_requests"),
        F.sum("input_tokens").alias("total_input_tokens"),
        F.sum("output_tokens").alias("total_output_tokens"),
        F.sum("cache_read_tokens").alias("total_cache_read"),
        F.sum("cache_creation_tokens").alias("total_cache_create"),
        F.sum("duration_ms").alias("_duration_sum"),
    )
    return grouped.select(
        "date",
        "model",
        "practice",
        "total_cost",
        "total_requests",
        "total_input_tokens",
        "total_output_tokens",
        "total_cache_read",
        "total_cache_create",
        (F.col("_duration_sum").cast("double") / F.col("total_requests")).alias("avg_duration_ms"),
    )


# Saved filters --------------------------------------------------------------

DIMENSIONS = ("date", "practice", "level", "model")


def _in_list(allowed: Column, value: Column) -> Column:
    no_condition = allowed.isNull() | (F.size(allowed) == 0)
    return no_condition | F.coalesce(F.array_contains(allowed, value), F.lit(False))


def filter_condition(honor: tuple[str, ...] = DIMENSIONS, date_col: str = "date") -> Column:
    """The predicate of a saved filter set (columns ``f_*``) on a fact row.

    A null date bound or a null/empty list adds no condition; a reversed
    range keeps nothing.  Only the dimensions in ``honor`` are applied.
    """
    cond = F.lit(True)
    if "date" in honor:
        cond = cond & (F.col("f_date_from").isNull() | (F.col(date_col) >= F.col("f_date_from")))
        cond = cond & (F.col("f_date_to").isNull() | (F.col(date_col) <= F.col("f_date_to")))
    if "practice" in honor:
        cond = cond & _in_list(F.col("f_practices"), F.col("practice"))
    if "level" in honor:
        cond = cond & _in_list(F.col("f_levels"), F.col("level"))
    if "model" in honor:
        cond = cond & _in_list(F.col("f_models"), F.col("model"))
    return cond


def prefixed_filters(filters: DataFrame) -> DataFrame:
    """The filter sets with ``f_`` column names (an already prefixed table is returned as it is)."""
    if "f_date_from" in filters.columns:
        return filters
    return filters.select(
        "filter_id",
        F.col("date_from").alias("f_date_from"),
        F.col("date_to").alias("f_date_to"),
        F.col("practices").alias("f_practices"),
        F.col("levels").alias("f_levels"),
        F.col("models").alias("f_models"),
    )


#: The list that restricts each dimension, in the order in which filter sets are indexed.
LISTS = {"model": "f_models", "practice": "f_practices", "level": "f_levels"}
#: Longest closed date range, in months, that is indexed by its months.
INDEXED_MONTHS = 24
_ANY = "any"


def _value(dimension: str, value: Column) -> Column:
    return F.concat(F.lit(f"{dimension}:"), value)


def _month(date: Column) -> Column:
    return F.concat(F.lit("month:"), F.date_format(date, "yyyy-MM"))


def indexed_filters(filters: DataFrame, honor: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """The filter sets by the values they can match, in column ``f_key``.

    A set is filed under each value of its first honored list; without one,
    under the months of its date range; a set that has neither, or an open or
    very long range, under one key that every row has.  A row has one key of
    each kind, so it meets a set at most once, and only sets that share a key
    are compared with it.
    """
    start, end = F.col("f_date_from"), F.col("f_date_to")
    keys = F.array(F.lit(_ANY))
    if "date" in honor:
        months = F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"), F.expr("interval 1 month"))
        keys = (
            F.when(start > end, F.array().cast("array<string>"))
            .when(F.months_between(end, start) <= INDEXED_MONTHS, F.transform(months, _month))
            .otherwise(keys)
        )
    for dimension, allowed in reversed(LISTS.items()):
        if dimension in honor:
            values = F.transform(F.array_distinct(allowed), partial(_value, dimension))
            keys = F.when(F.size(allowed) > 0, values).otherwise(keys)
    return prefixed_filters(filters).withColumn("f_key", F.explode(keys))


def with_filters(rows: DataFrame, filters: DataFrame, honor: tuple[str, ...], date_col: str = "date") -> DataFrame:
    """Each row once per filter set that keeps it, with that set's ``filter_id``.

    ``filters`` is the saved filter table or its :func:`prefixed_filters` form.
    Rows meet the sets through :func:`indexed_filters`, by equality of keys, so
    Spark broadcasts the index where it is small and shuffles it where it isn't.
    """
    keys = [F.lit(_ANY)]
    keys += [_value(d, F.col(d)) for d in LISTS if d in honor]
    if "date" in honor:
        keys.append(_month(F.col(date_col)))
    keyed = rows.withColumn("_key", F.explode(F.array(*keys)))
    kept = keyed.join(indexed_filters(filters, honor), (F.col("_key") == F.col("f_key")) & filter_condition(honor, date_col))
    return kept.drop("_key", "f_key", "f_date_from", "f_date_to", "f_practices", "f_levels", "f_models")


def apply_filters(enriched_requests: DataFrame, filters: DataFrame) -> DataFrame:
    """Which attributed requests each saved filter set keeps: ``filter_id, event_id``."""
    return with_filters(enriched_requests, filters, DIMENSIONS).select("filter_id", "event_id")
