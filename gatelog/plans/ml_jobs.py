"""Model and statistics jobs over a folder of tables.

Inputs are the labelled embedding vectors, the labelled documents, the
order lines (ratings) and the per-device visit intervals derived from the
funnel log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.operators import ml, visits
from gatelog.session import scratch_path
from gatelog.sources.tables import read_table
from gatelog.sources.writers import write_parquet


def _vectors(spark, data_dir):
    return ml.labelled_vectors(read_table(spark, data_dir, "embeddings"))


def _unlabelled_vectors(spark, data_dir):
    return ml.labelled_vectors(read_table(spark, data_dir, "embeddings"), require_label=False)


def _docs(spark, data_dir):
    return ml.labelled_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def _intervals(spark, data_dir):
    return visits.visit_interval_features(read_table(spark, data_dir, "login_flow"))


def visitor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.visitor_clusters(_intervals(spark, data_dir))


def visitor_cluster_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.cluster_costs(_intervals(spark, data_dir))


def kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.kmeans_vectors(_unlabelled_vectors(spark, data_dir), k=10)


def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.gaussian_mixture(_unlabelled_vectors(spark, data_dir), k=4)


def recommend_items(spark: SparkSession, data_dir: str, cap: float = 50.0) -> DataFrame:
    """ALS over (customer, part) ratings: summed ordered quantity, capped at ``cap``, divided by 10.

    Lines without a customer, part or quantity carry no rating and are left out.
    """
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    ratings = (lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"])
               .where(F.col("o_custkey").isNotNull() & F.col("l_partkey").isNotNull()
                      & F.col("l_quantity").isNotNull())
               .groupBy(F.col("o_custkey").alias("user"), F.col("l_partkey").alias("item"))
               .agg((F.least(F.sum(F.col("l_quantity").cast("double")), F.lit(cap)) / 10.0).alias("rating")))
    return ml.recommend(ratings)


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.logistic_classifier(_vectors(spark, data_dir))


def predict_return_visits(spark: SparkSession, data_dir: str, train_month: str = "2025-09-01", score_month: str = "2025-10-01",
                          folder: str | None = None) -> DataFrame:
    """Which devices of the latest full month come back; the model and its quality stay in ``folder``, a new one."""
    rows = visits.device_rows(read_table(spark, data_dir, "login_flow"))
    return ml.predict_return_visits(rows, train_month, score_month, folder or scratch_path(spark, "return-visits"))


def rank_return_predictors(spark: SparkSession, data_dir: str, month: str = "2025-10-01") -> DataFrame:
    """Which measure of a month's visits tells best who comes back the next month."""
    return ml.rank_return_predictors(visits.device_rows(read_table(spark, data_dir, "login_flow")), month)


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.naive_bayes(_vectors(spark, data_dir))


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.tree_classifier(_vectors(spark, data_dir))


def tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.tree_regressor(_vectors(spark, data_dir))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.random_forest(_vectors(spark, data_dir))


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.boosted_trees(_vectors(spark, data_dir))


def text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.text_classifier(_docs(spark, data_dir))


def tune_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.tune_text_classifier(_docs(spark, data_dir))


def similar_words(spark: SparkSession, data_dir: str, word: str | None = None) -> DataFrame:
    return ml.similar_words(read_table(spark, data_dir, "documents"), word)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.index_labels(read_table(spark, data_dir, "embeddings"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality labels scored against the prediction 1 - toxic."""
    labels = read_table(spark, data_dir, "labels")
    return ml.classification_metrics(labels.select(F.col("quality").alias("label"),
                                                   (1 - F.col("toxic")).alias("prediction")))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line prices against quantity x retail price."""
    li = read_table(spark, data_dir, "lineitem").select("l_partkey", "l_quantity", "l_extendedprice")
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_retailprice")
    j = li.join(part, li["l_partkey"] == part["p_partkey"])
    return ml.regression_metrics(j.select(F.col("l_extendedprice").alias("label"),
                                          (F.col("l_quantity") * F.col("p_retailprice")).alias("prediction")))


def score_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    return ml.save_and_score(_vectors(spark, data_dir), model_path or scratch_path(spark, "logistic-model"))


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.label_correlations(read_table(spark, data_dir, "embeddings"))


def feature_summary(spark: SparkSession, data_dir: str, copy_path: str | None = None) -> DataFrame:
    """Feature means of the embeddings after a Parquet write and re-read."""
    path = copy_path or scratch_path(spark, "embeddings-copy")
    write_parquet(read_table(spark, data_dir, "embeddings"), path)
    return ml.feature_summary(spark.read.parquet(path))
