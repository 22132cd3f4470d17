"""Spark ML models trained on area variables."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.functions.names import column, quoted
from rowgraft.io.scratch import materialize, create_scratch_folder

SEED = 11
# Keeps coefficients finite when features are collinear or the classes are perfectly separable.
RIDGE_PENALTY = 1e-3


def compute_census_shares(census_df: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Compute ``shares`` per ``oa`` by dividing each file's other cells by its first (the total).

    Suppressed cells count as 0. Areas missing a file, or whose total is not positive, are dropped.
    """
    total = F.get("cells", 0)
    category_cells = F.slice("cells", 2, F.size("cells"))
    shares = F.transform(
        category_cells, lambda cell: F.coalesce(cell / total, F.lit(0.0))
    )
    valid_df = census_df.filter(F.col("file_name").isin(*file_names) & (total > 0))
    file_shares = [
        F.any_value(F.when(F.col("file_name") == name, shares), True)
        for name in file_names
    ]
    return valid_df.groupBy("oa").agg(F.concat(*file_shares).alias("shares")).dropna()


def cluster_areas(shares_df: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each ``oa`` to a k-means ``cluster``, using its ``shares`` as features."""
    features_df = materialize(shares_df).withColumn(
        "features", array_to_vector("shares")
    )
    if features_df.isEmpty():
        return features_df.select("oa", F.lit(0).alias("cluster"))
    model = KMeans(k=num_clusters, seed=SEED, predictionCol="cluster").fit(features_df)
    return model.transform(features_df).select("oa", "cluster")


def fit_risk_model(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression to a boolean label. Apply it with :func:`score_risk`.

    As in Laplace smoothing, one pseudo-observation with mean feature values is added per class. The
    fit is therefore defined even if the training set is empty or contains only one class.
    """
    prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    observed_df = train_df.select(
        *map(column, feature_cols), column(label_col).cast("double").alias("label")
    )
    labelled_df = observed_df.unionByName(prior_df, allowMissingColumns=True)
    regression = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
    preprocessing_stages = _build_preprocessing_stages(train_df, feature_cols)
    model = regression.fit(PipelineModel(preprocessing_stages).transform(labelled_df))
    return PipelineModel(
        [*preprocessing_stages, _strip_training_summary(train_df.sparkSession, model)]
    )


def score_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted probability as ``risk``, including for records with missing features."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(df).select(*map(column, df.columns), risk)


def impute_by_regression(
    areas_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add ``predicted`` from a linear regression trained on rows with a non-null ``label_col``."""
    train_df = areas_df.filter(column(label_col).isNotNull())
    if train_df.isEmpty():
        return areas_df.withColumn("predicted", F.lit(None).cast("double"))
    regression = LinearRegression(
        labelCol=label_col,
        predictionCol="predicted",
        regParam=RIDGE_PENALTY,
        solver="normal",
    )
    model = Pipeline(
        stages=[*_build_preprocessing_stages(train_df, feature_cols), regression]
    ).fit(train_df)
    return model.transform(areas_df).select(*map(column, areas_df.columns), "predicted")


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session and would be serialized into every scoring task. Spark cannot
    serialize a session that has used an ``Observation``, which crosswalk resolution does.
    """
    model_location = create_scratch_folder(spark) / "regression"
    model.save(model_location.path)
    return LogisticRegressionModel.load(model_location.literal)


def _build_preprocessing_stages(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> list[Transformer]:
    """Build stages that impute nulls and assemble the feature vector.

    Nulls are filled with the training mean, or with 0 if the feature is entirely null.
    """
    means = train_df.agg(
        *(F.avg(column(name).cast("double")) for name in feature_cols)
    ).first()
    impute_exprs = {
        f"_feature_{index}": f"coalesce(double({quoted(name)}), double('{mean or 0.0!r}'))"
        for index, (name, mean) in enumerate(zip(feature_cols, means, strict=True))
    }
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in impute_exprs.items())
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(impute_exprs), outputCol="features"),
    ]
