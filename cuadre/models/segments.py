"""Customer segmentation based on income, credit limit and credit utilisation.

Customers are binned into a fine grid, and k-means runs on the cell means, weighted by count. The
table is therefore scanned a fixed number of times, and each iteration sees only one row per cell.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    rint,
    stddev_pop,
)

from cuadre.functions.columns import clamp
from cuadre.models.convergence import SAFETY_LIMIT, require_convergence
from cuadre.operators.rows import create_local_df
from cuadre.parameters import require
from cuadre.sources.inputs import Inputs
from cuadre.sources.staging import stage
from cuadre.sources.warehouse import Warehouse

FEATURE_COLUMNS = ("log_income", "log_credit", "credit_use")
# One row per segment: its standardised centroid, plus the scaling parameters shared by all rows.
MODEL_COLUMNS = (
    "segment int, centre array<double>, mean array<double>, deviation array<double>"
)

_CELLS_PER_STDDEV = 8


def build_customer_features(customers_df: DataFrame) -> DataFrame:
    """Build features for customers with a positive income and credit limit and a known balance."""
    utilisation = clamp(col("saldo") / col("credito"), 0, 1)
    return (
        customers_df.filter("renta > 0 AND credito > 0 AND saldo IS NOT NULL")
        .select("numrun", log("renta"), log("credito"), utilisation)
        .toDF("numrun", *FEATURE_COLUMNS)
    )


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    """Return the z-score of each feature, or 0 for a feature with zero variance."""
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    ]


def _fit_centroids(
    features_df: DataFrame, scaled_cols: list[Column], segments: int, seed: int
) -> list[list[float]]:
    cell_cols = [
        rint(x * _CELLS_PER_STDDEV).alias(f"cell_{i}")
        for i, x in enumerate(scaled_cols)
    ]
    cell_mean = array(*map(avg, scaled_cols)).alias("mean")
    cells_df = stage(
        features_df.groupBy(*cell_cols).agg(cell_mean, count("*").alias("weight"))
    )
    # The default block solver fails when there are fewer distinct cells than segments.
    kmeans = KMeans(
        k=segments, seed=seed, weightCol="weight", maxIter=SAFETY_LIMIT, solver="row"
    )
    model = kmeans.fit(cells_df.withColumn("features", array_to_vector(col("mean"))))
    require_convergence("k-means", model.summary.numIter)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def train_segment_model(features_df: DataFrame, segments: int, seed: int) -> DataFrame:
    """Fit segments, numbered by ascending income. Near-identical inputs yield fewer segments."""
    row_count, means, stddevs = features_df.agg(
        count("*"),
        array(*map(avg, FEATURE_COLUMNS)),
        array(*map(stddev_pop, FEATURE_COLUMNS)),
    ).first()
    centroids = (
        _fit_centroids(
            features_df, _standardise_features(means, stddevs), segments, seed
        )
        if row_count
        else []
    )
    rows = [
        (segment, centroid, means, stddevs)
        for segment, centroid in enumerate(centroids)
    ]
    return create_local_df(features_df.sparkSession, rows, MODEL_COLUMNS)


def assign_segments(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Assign each customer to the segment with the nearest centroid."""
    segments = sorted(model_df.collect())
    if not segments:
        return features_df.select("numrun", lit(None).cast("int").alias("segment"))
    scaled_cols = _standardise_features(segments[0].mean, segments[0].deviation)

    def squared_distance(centroid: list[float]) -> Column:
        return sum((x - c) * (x - c) for x, c in zip(scaled_cols, centroid))

    distances = array(*[squared_distance(segment.centre) for segment in segments])
    nearest_segment = array_position(distances, array_min(distances)) - 1
    return features_df.select("numrun", nearest_segment.cast("int").alias("segment"))


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    seed: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and publish the segmentation model, then assign customers to segments."""
    require(segments >= 2, "segments must be at least 2")
    features_df = build_customer_features(Inputs(spark, data_dir).people)
    model_table = Warehouse(spark, output_dir).table("segment_model")
    return assign_segments(
        features_df,
        model_table.publish(train_segment_model(features_df, segments, seed)),
    )
