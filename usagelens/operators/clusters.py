"""Groups of users who work alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.reports import tool_usage, top_tools, user_leaderboard

#: Tools whose share of a user's decisions is a feature.
FEATURE_TOOLS = 8
#: Starting points that are tried until no cluster is empty.
ATTEMPTS = 50


def user_features(requests: DataFrame, tools: DataFrame) -> DataFrame:
    """``email`` and ``features``: cost and requests per session and the share of each of the top tools.

    Features have mean 0 and deviation 1 over all users; one that is equal for all is 0.
    """
    board = user_leaderboard(requests).select(
        "email",
        (F.col("total_cost") / F.col("total_sessions")).alias("f0"),
        (F.col("total_requests") / F.col("total_sessions")).alias("f1"),
    )
    top = [row.tool_name for row in top_tools(tool_usage(tools), FEATURE_TOOLS).orderBy("rank").collect()]
    names = ["f0", "f1", *(f"f{i + 2}" for i in range(len(top)))]
    shares = tools.where("event_type = 'tool_decision'").groupBy(F.col("user_email").alias("email")).agg(
        F.sum("n").alias("decisions"),
        *(F.sum(F.when(F.col("tool_name") == tool, F.col("n")).otherwise(0)).alias(f) for tool, f in zip(top, names[2:])),
    )
    shares = shares.select("email", *((F.col(f) / F.col("decisions")).alias(f) for f in names[2:]))
    users = board.join(shares, "email", "left").fillna(0.0)
    moments = users.agg(*(
        F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("deviation"), (F.max(f) > F.min(f)).alias("differs")).alias(f)
        for f in names
    )).first()
    standard = [
        (F.col(f) - moments[f]["mean"]) / moments[f]["deviation"] if moments[f]["differs"] else F.lit(0.0) for f in names
    ]
    return users.select("email", F.array(*standard).alias("features"))


def user_clusters(features: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """``email, cluster, distance``: k-means over the users' features, run until no user changes cluster.

    There are ``k`` clusters, or one for each distinct feature vector if those
    are fewer.  ``distance`` is the distance to the mean of the cluster's members.
    """
    features = features.persist()
    distinct = [row.features for row in features.select("features").distinct().limit(k).collect()]
    if len(distinct) < k:
        place = F.array_position(F.array(*(F.array(*map(F.lit, v)) for v in distinct)), F.col("features")) if distinct else F.lit(1)
        return features.select("email", (place - 1).cast("int").alias("cluster"), F.lit(0.0).alias("distance"))
    vectors = features.withColumn("vector", array_to_vector("features"))
    for attempt in range(ATTEMPTS):
        means = KMeans(k=k, seed=seed + attempt, maxIter=1000, tol=0.0, featuresCol="vector", predictionCol="cluster")
        model = means.fit(vectors)
        if model.hasSummary and len(model.clusterCenters()) == k and min(model.summary.clusterSizes) > 0:
            break
    else:
        raise RuntimeError(f"no start gave {k} clusters with members")
    centres = F.array(*(F.array(*(F.lit(float(x)) for x in centre)) for centre in model.clusterCenters()))
    found = model.transform(vectors).withColumn("centre", F.get(centres, F.col("cluster")))
    gaps = F.zip_with(vector_to_array("vector"), "centre", lambda a, b: (a - b) * (a - b))
    return found.select("email", "cluster", F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda a, b: a + b)).alias("distance"))
