"""Taxonomy discovery: distinctive words per category, and theme clustering of unclassified articles."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit

from pagesheaf.functions.expressions import nested_literal
from pagesheaf.functions.text import distinct_words
from pagesheaf.operators.ordering import top_per_group
from pagesheaf.operators.skew import join_small_lookup, salted_join
from pagesheaf.operators.taxonomy import Taxonomy
from pagesheaf.scratch import checkpoint
from pagesheaf.session import run_concurrently

NUM_HASH_FEATURES = 2**16

_KMEANS_RUNS = 4
_MIN_WEIGHT = 0.5


def find_distinctive_words(
    articles: DataFrame,
    taxonomy: Taxonomy,
    per_category: int = 20,
    min_articles: int = 3,
) -> DataFrame:
    """Return the most distinctive words for each category of ``taxonomy``, excluding existing keywords.

    ``lift`` is the smoothed fraction of the category's articles that contain the word, divided by the same
    fraction for the articles of all other categories.
    """
    sizes = articles.groupBy("category").agg(count("*").alias("size"))
    sizes = checkpoint(sizes.join(taxonomy.categories(), "category"))
    category_size = col("size")
    complement_size = (sizes.agg(F.sum("size")).first()[0] or 0) - category_size

    classified = join_small_lookup(articles, sizes, "category", "content")
    occurrences = classified.select(
        "category", "size", explode(distinct_words(col("content"))).alias("term")
    )
    counts = checkpoint(
        occurrences.groupBy("term", "category", "size").agg(
            count("*").alias("n_inside")
        )
    )
    terms = counts.groupBy("term").agg(F.sum("n_inside").alias("n_all"))
    new_terms = terms.join(taxonomy.table, col("term") == col("keyword"), "left_anti")
    candidates = salted_join(
        counts.filter(col("n_inside") >= min_articles), new_terms, "term", "category"
    )
    candidates = candidates.withColumn("n_outside", col("n_all") - col("n_inside"))
    # Within a category, lift is proportional to this ratio. Its 25 decimal places prevent ties due to rounding.
    exact_ratio = (col("n_inside") + 1).cast("decimal(25,12)") / (
        col("n_outside") + 1
    ).cast("decimal(12,0)")
    order_by = [exact_ratio.desc(), desc("n_inside"), "term"]
    top_terms = top_per_group(candidates, "category", order_by, per_category, "rank_no")
    lift = ((col("n_inside") + 1) / (category_size + 2)) / (
        (col("n_outside") + 1) / (complement_size + 2)
    )
    return top_terms.select(
        "category", "term", "rank_no", "n_inside", "n_outside", lift.alias("lift")
    )


def cluster_themes(
    articles: DataFrame, n_themes: int = 8, n_terms: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster ``(url, content)`` rows using spherical k-means on their TF-IDF vectors.

    Each article gets its ``theme_no`` (1 is the largest theme), the theme's ``n_articles`` and its most
    distinctive ``terms``. Words are not filtered by frequency; only articles without words have no theme.
    """
    docs = articles.select("url", distinct_words(col("content")).alias("words"))
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_HASH_FEATURES, binary=True
    )
    docs = checkpoint(hashing_tf.transform(docs))
    has_words = F.size("words") > 0
    themes = {}
    assignments = docs.filter(~has_words).select(
        "url", lit(None).cast("int").alias("prediction")
    )
    if not docs.filter(has_words).isEmpty():
        vectors = _tf_idf(docs.filter(has_words))
        clustered = checkpoint(
            _fit_best_kmeans(vectors, n_themes, seed)
            .transform(vectors)
            .drop("features")
        )
        themes = _describe_clusters(clustered, n_terms)
        assignments = assignments.union(clustered.select("url", "prediction"))
    theme_map = nested_literal(
        themes, "map<string, struct<theme_no: int, n_articles: bigint, terms: string>>"
    )
    return assignments.withColumn(
        "theme", theme_map[col("prediction").cast("string")]
    ).select("url", "theme.*")


def _describe_clusters(clustered: DataFrame, n_terms: int) -> dict[str, dict]:
    """Rank clusters by size and label each with the words whose in-cluster share most exceeds their overall share."""
    sizes = dict(
        clustered.groupBy("prediction")
        .count()
        .orderBy(desc("count"), "prediction")
        .collect()
    )
    counts = (
        clustered.select("prediction", explode("words").alias("word"))
        .groupBy("word", "prediction")
        .count()
    )
    cluster_share = (
        col("count")
        / nested_literal(sizes, "map<string, bigint>")[col("prediction").cast("string")]
    )
    overall_share = F.sum("count").over(Window.partitionBy("word")) / sum(
        sizes.values()
    )
    contrasts = counts.withColumn("contrast", cluster_share - overall_share)
    top_terms = top_per_group(
        contrasts,
        "prediction",
        [desc("contrast"), desc("count"), "word"],
        n_terms,
        "rank",
    )
    top_terms = sorted(top_terms.select("rank", "prediction", "word").collect())
    return {
        str(cluster): {
            "theme_no": theme_no,
            "n_articles": size,
            "terms": " ".join(
                word for _, word_cluster, word in top_terms if word_cluster == cluster
            ),
        }
        for theme_no, (cluster, size) in enumerate(sizes.items(), start=1)
    }


def _fit_best_kmeans(vectors: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model, as one run can end in a poor local optimum."""
    estimators = (
        KMeans(k=k, seed=seed + run, maxIter=10, distanceMeasure="cosine")
        for run in range(_KMEANS_RUNS)
    )
    models = run_concurrently(
        vectors.sparkSession,
        (partial(estimator.fit, vectors) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _tf_idf(docs: DataFrame) -> DataFrame:
    """Replace ``counts`` with L2-normalised TF-IDF ``features``. Words in every document keep a small weight."""
    idf_model = IDF(inputCol="counts").fit(docs)
    weights = Vectors.dense(idf_model.idf.toArray() + _MIN_WEIGHT)
    weighted = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="weighted"
    ).transform(docs)
    return (
        Normalizer(inputCol="weighted", outputCol="features")
        .transform(weighted)
        .drop("counts", "weighted")
    )
