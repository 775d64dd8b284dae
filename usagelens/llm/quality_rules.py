"""Quality rules: fixed limits on text statistics, then robust outlier rejection per language and source.

Each text gives a vector of transformed statistics.  For every language and
source the minimum-covariance-determinant method finds the centre and spread
of the little more than half of texts that lie closest together, so that junk
can't widen the estimate that should expose it.  Texts whose Mahalanobis
distance from that centre is implausible are rejected.  Everything is built
from SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.storage import without, written

#: The code points that part words.
SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

#: Share of a group's texts that its estimates rest on, and steps that concentrate them. The rest may all be junk.
CORE_SHARE = 0.55
STEPS = 3
#: Texts that a language and source needs for estimates of its own; smaller ones share their language's.
LEAST_TEXTS = 100
#: Chance that an ordinary text exceeds the cutoff, were its statistics normally distributed.
TAIL = 1e-9

#: Least standard deviation of each statistic, so that a group of uniform texts doesn't reject every small difference.
FEATURES = {"word_length": 0.08, "sign_share": 0.05, "repeat_share": 0.12, "symbol_share": 0.05}
_NAMES = list(FEATURES)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur twice or more, from the hash of each word."""

    def covered(windows: Column) -> Column:
        places = F.array_sort(F.transform(
            F.filter(
                windows,
                lambda w, i: F.get(windows, i - 1)["h"].eqNullSafe(w["h"]) | F.get(windows, i + 1)["h"].eqNullSafe(w["h"]),
            ),
            lambda w: w["at"],
        ))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
            lambda a, at: F.struct((a["words"] + F.least(F.lit(3), at - a["last"])).alias("words"), at.alias("last")),
            lambda a: a["words"],
        )

    def of_windows(windows: Column) -> Column:
        distinct = F.size(F.array_distinct(F.transform(windows, lambda w: w["h"])))
        return F.when(distinct == F.size(windows), 0).otherwise(_let(F.sort_array(windows), covered))

    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("at")),
    )
    return _let(windows, of_windows)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of each whole text; a null text has no words.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in
    three-word windows found twice or more), and for the outlier test n_letters.
    """
    text = F.coalesce("text", F.lit(""))
    hashes = F.transform(F.array_remove(F.split(text, f"[{SPACE}]+"), ""), lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    words = _let(hashes, lambda h: F.struct(F.size(h).alias("n"), _repeated_words(h).alias("repeats")))
    repeated_lines = _let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))
    counted = docs.select(
        "doc_id", "lang", "source",
        words.alias("words"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        F.char_length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace(text, r"\P{L}+", "")).cast("long").alias("n_letters"),
    )
    return counted.select(
        "doc_id", "lang", "source",
        F.col("words.n").cast("long").alias("n_words"),
        "word_chars", "n_symbols", "n_dup_lines",
        F.col("words.repeats").cast("long").alias("n_repeat_words"),
        "n_letters",
    )


def _chi2_quantile(share: float, freedom: int = len(_NAMES)) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))
        low, high = (x, high) if above > 1 - share else (low, x)
    return low


def _features() -> list[Column]:
    n = F.greatest("n_words", F.lit(1))
    return [
        F.log(F.greatest("word_chars", F.lit(1)) / n).alias("word_length"),
        F.sqrt(1 - F.col("n_letters") / F.greatest("word_chars", F.lit(1))).alias("sign_share"),
        F.sqrt(F.col("n_repeat_words") / n).alias("repeat_share"),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbol_share"),
    ]


def _distance() -> Column:
    """Squared Mahalanobis distance from centre m_i and covariance c_ij, by Cholesky factors."""
    p = range(len(_NAMES))
    factor: dict[tuple[int, int], Column] = {}
    for i in p:
        for j in range(i + 1):
            rest = F.col(f"c_{i}{j}")
            for k in range(j):
                rest = rest - factor[i, k] * factor[j, k]
            factor[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / factor[j, j]
    solved: list[Column] = []
    for i in p:
        rest = F.col(_NAMES[i]) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - factor[i, k] * solved[k]
        solved.append(rest / factor[i, i])
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def _estimates(vectors: DataFrame) -> DataFrame:
    """Centre and covariance of each group's vectors; the least deviations are added to the variances."""
    means = [F.avg(name).alias(f"m_{i}") for i, name in enumerate(_NAMES)]
    spreads = [
        (F.covar_pop(_NAMES[i], _NAMES[j]) + (FEATURES[_NAMES[i]] ** 2 if i == j else 0)).alias(f"c_{i}{j}")
        for i, j in _PAIRS
    ]
    return written(vectors.groupBy("cell").agg(*means, *spreads), "estimates")


def _first_core(vectors: DataFrame) -> DataFrame:
    """The texts closest to their group's medians, each statistic measured by its least deviation."""
    medians = written(
        vectors.groupBy("cell").agg(*(F.percentile_approx(n, 0.5, 1000).alias(f"m_{i}") for i, n in enumerate(_NAMES))),
        "medians",
    )
    away = sum((F.abs(F.col(n) - F.col(f"m_{i}")) / FEATURES[n] for i, n in enumerate(_NAMES)), F.lit(0.0))
    return _core(vectors.join(medians, "cell").withColumn("distance", away))


def _core(measured: DataFrame) -> DataFrame:
    """The share of each group's texts with the least distances."""
    limits = written(
        measured.groupBy("cell").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), "limits"
    )
    return measured.join(limits, "cell").where("distance <= limit").select("cell", *_NAMES)


def outlier_distances(statistics: DataFrame) -> DataFrame:
    """``statistics`` with ``distance``, scaled so that half of each group's texts lie below the chi-square median.

    Groups are languages and sources, nulls being values of their own.
    """
    counts = written(statistics.groupBy("lang", "source").count(), "groups")
    own = F.col("count") >= LEAST_TEXTS
    cell = F.to_json(F.struct("lang", own.alias("own"), F.when(own, F.col("source")).alias("source")))
    groups = counts.select(F.col("lang").alias("l"), F.col("source").alias("s"), cell.alias("cell"))
    vectors = statistics.join(groups, F.expr("lang <=> l and source <=> s")).drop("l", "s")
    vectors = written(vectors.select("*", *_features()), "vectors")
    core = _first_core(vectors)
    for _ in range(STEPS):
        measured = vectors.join(_estimates(core), "cell").withColumn("distance", _distance())
        core = _core(measured)
    scales = written(measured.groupBy("cell").agg(F.percentile_approx("distance", 0.5, 1000).alias("median")), "scales")
    usual = _chi2_quantile(0.5)
    return measured.join(scales, "cell").withColumn(
        "distance", F.col("distance") * usual / F.greatest("median", F.lit(usual))
    )


def judge_documents(docs: DataFrame, least_words: int = 50, most_repeats: int = 50) -> DataFrame:
    """The statistics of each document with base_failed, distance and kept.

    Texts with fewer than ``least_words`` words, or with more than
    ``most_repeats`` per cent of them in repeated windows, fail at once and take
    no part in the estimates; their distance is null.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    statistics = written(text_statistics(docs).withColumn("base_failed", failed), "statistics")
    passed = outlier_distances(statistics.where("not base_failed"))
    judged = passed.withColumn("kept", F.col("distance") <= _chi2_quantile(1 - TAIL))
    columns = [*statistics.columns, "distance", "kept"]
    return judged.select(*columns).unionByName(
        statistics.where("base_failed").select("*", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    )


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep; rows with the same doc_id share the worst verdict."""
    rejected = judge_documents(docs).where("not kept").select("doc_id")
    return without(docs, rejected)
