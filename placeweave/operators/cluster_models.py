"""Using clusterings of category sets: placing new POIs, and choosing how many clusters to make."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.operators.encoding import multi_hot_encode
from placeweave.operators.similarity import set_key
from placeweave.session import cut_lineage

#: Centres whose squared distances differ by less are equally near.
TIE = 1e-9


def nearest_clusters(pois: DataFrame, clustered: DataFrame) -> DataFrame:
    """``(poi_id, cluster_id, distance)``: the saved cluster whose centre is nearest to each POI.

    Both inputs have ``categories``; ``clustered`` also has ``cluster_id``.  A POI is a 0/1
    vector over all category names, and a cluster's centre is the mean of its POIs, so it
    holds the share of them with each name.  Ties go to the smallest ``cluster_id``.

    A set meets only clusters that share a name with it.  Among all others, which are
    farther the longer their centre is, the shortest centre stands for the rest.  Distances
    are worked out once per distinct set.  Without saved clusters there are no rows.
    """
    names = lambda c: F.array_distinct(F.filter(F.coalesce(c, F.array().cast("array<string>")), lambda n: n.isNotNull()))
    sizes = clustered.groupBy("cluster_id").agg(F.count("*").alias("size"))
    counts = clustered.select("cluster_id", F.explode(names(F.col("categories"))).alias("name")).groupBy("cluster_id", "name").agg(F.count("*").alias("n"))
    shares = counts.join(sizes, "cluster_id").select("cluster_id", "name", (F.col("n") / F.col("size")).alias("share"))
    lengths = sizes.join(shares.groupBy("cluster_id").agg(F.sum(F.col("share") ** 2).alias("length")), "cluster_id", "left").select(
        "cluster_id", F.coalesce("length", F.lit(0.0)).alias("length")
    )
    lengths = cut_lineage(lengths)
    least = lengths.agg(F.min("length")).first()[0]
    if least is None:
        return pois.select("poi_id", F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")).limit(0)
    short = lengths.where(F.col("length") < least + TIE).orderBy("cluster_id").first()

    keyed = pois.select("poi_id", names(F.col("categories")).alias("names")).withColumn("key", set_key(F.col("names")))
    sets = cut_lineage(keyed.groupBy("key").agg(F.first("names").alias("names")).select("key", "names", F.size("names").alias("count")))
    common = sets.select("key", "count", F.explode("names").alias("name")).join(shares, "name").groupBy("key", "count", "cluster_id").agg(F.sum("share").alias("shared"))
    near = common.join(lengths, "cluster_id").select("key", "cluster_id", (F.col("count") - 2 * F.col("shared") + F.col("length")).alias("square"))
    far = sets.select("key", F.lit(short.cluster_id).alias("cluster_id"), (F.col("count") + F.lit(short.length)).alias("square"))
    # The cluster with the shortest centre may share names as well; its true distance is the smaller one.
    met = near.unionByName(far).withColumn("best", F.min("square").over(Window.partitionBy("key")))
    tied = met.where(F.col("square") < F.col("best") + TIE)
    chosen = tied.groupBy("key").agg(F.min(F.struct("cluster_id", "square")).alias("c"))
    return keyed.join(chosen, "key").select("poi_id", F.col("c.cluster_id").alias("cluster_id"), F.sqrt(F.greatest(F.lit(0.0), F.col("c.square"))).alias("distance"))


def compare_cluster_counts(pois: DataFrame, counts: range = range(2, 21), max_iter: int = 5, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """k-means on the POIs' category sets for every number of clusters in ``counts``.

    The first table has ``k, n_clusters, cost, silhouette, best``: the clusters in use, the
    squared distances to their means, the mean silhouette by squared distance, and whether it
    is the highest (of equal ones the smallest ``k``).  The second has ``k, poi_id, cluster_id``.
    Numbers above that of distinct category sets are left out.
    """
    data = cut_lineage(multi_hot_encode(pois, as_array=False).join(pois.select("poi_id", "categories"), "poi_id"))
    distinct = data.select(set_key(F.col("categories"))).distinct().count()
    judge = ClusteringEvaluator(distanceMeasure="squaredEuclidean", predictionCol="cluster_id")
    silhouettes, assigned = {}, []
    for k in counts:
        if k > distinct:
            break
        model = KMeans(k=k, maxIter=max_iter, seed=seed, predictionCol="cluster_id").fit(data)
        found = cut_lineage(model.transform(data).select("poi_id", "cluster_id", "features", "categories"))
        silhouettes[k] = judge.evaluate(found) if found.select("cluster_id").distinct().count() > 1 else 0.0
        assigned.append(found.select(F.lit(k).alias("k"), "poi_id", "cluster_id", "categories"))
    schema = "k int, silhouette double, best boolean"
    best = max(silhouettes, key=lambda k: (silhouettes[k], -k), default=None)
    scores = pois.sparkSession.createDataFrame([(k, float(s), k == best) for k, s in silhouettes.items()], schema)
    if not assigned:
        none = pois.select(F.lit(0).alias("k"), "poi_id", F.lit(0).alias("cluster_id")).limit(0)
        return scores.select("k", F.lit(0).alias("n_clusters"), F.lit(0.0).alias("cost"), "silhouette", "best"), none
    together = reduce(DataFrame.unionByName, assigned)
    # A 0/1 vector's squared length is its number of names, and a mean's follows from the names' counts.
    clusters = together.groupBy("k", "cluster_id").agg(F.count("*").alias("size"), F.sum(F.size("categories")).alias("names"))
    means = together.select("k", "cluster_id", F.explode("categories").alias("name")).groupBy("k", "cluster_id", "name").agg(F.count("*").alias("n"))
    means = means.groupBy("k", "cluster_id").agg(F.sum(F.col("n").cast("double") ** 2).alias("squares"))
    cost = F.col("names") - F.coalesce("squares", F.lit(0.0)) / F.col("size")
    costs = clusters.join(means, ["k", "cluster_id"], "left").groupBy("k").agg(F.count("*").cast("int").alias("n_clusters"), F.sum(cost).alias("cost"))
    return scores.join(costs, "k").select("k", "n_clusters", "cost", "silhouette", "best"), together.drop("categories")
