"""Estimating the rent of properties that have never been leased.

Rent is modelled as a power of the area, multiplied by factors for property type and district, which
is a linear regression in log space. Properties are first averaged by type, district and area bin,
so the model is fitted to a small weighted table regardless of the number of properties.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, isnull, lit, log, when

from cuadre.functions.columns import clamp
from cuadre.models.store import get_latest_model_path, save_model
from cuadre.sources.inputs import Inputs
from cuadre.sources.staging import stage
from cuadre.sources.warehouse import Warehouse

MODEL = "rent_model"

# Unseen categories hash to an index whose coefficient the small ridge penalty has kept at zero.
_NUM_FEATURES = 1024
_RIDGE_PENALTY = 1e-4
# Weight of each example's area-masked copy, used to learn rents when the area is missing.
_NO_AREA_WEIGHT = 0.01
# Valid range of the rent column. A model fitted to very few rows may extrapolate far beyond it.
_RENT_BOUNDS = (1, 2**31 - 1)


def _with_features(properties: DataFrame) -> DataFrame:
    """Add hashed features. Nulls are skipped, so rows with no area use a separate type feature."""
    has_area = col("superficie") > 0
    property_type = col("id_tipo_propiedad")
    raw_features = properties.withColumns(
        {
            "log_area": when(has_area, log("superficie")),
            "kind": when(has_area, property_type),
            "kind_without_area": when(~has_area, property_type),
        }
    )
    categorical_cols = ["kind", "kind_without_area", "id_comuna"]
    hasher = FeatureHasher(
        inputCols=["log_area", *categorical_cols],
        categoricalCols=categorical_cols,
        numFeatures=_NUM_FEATURES,
        outputCol="features",
    )
    return hasher.transform(raw_features)


def train_rent_model(properties: DataFrame) -> LinearRegressionModel | None:
    """Train on leased properties with a positive area and rent. Return None if there are none."""
    leased = properties.filter(
        "fecini_arriendo IS NOT NULL AND superficie > 0 AND valor_arriendo > 0"
    )
    grouped = stage(
        leased.groupBy("id_tipo_propiedad", "id_comuna", F.round(log("superficie"), 1))
        .agg(
            exp(avg(log("superficie"))).alias("superficie"),
            avg(log("valor_arriendo")).alias("label"),
            count("*").cast("double").alias("weight"),
        )
        .select("id_tipo_propiedad", "id_comuna", "superficie", "label", "weight")
    )
    if grouped.isEmpty():
        return None
    no_area_overrides = {
        "superficie": lit(0.0),
        "weight": col("weight") * _NO_AREA_WEIGHT,
    }
    examples = grouped.union(grouped.withColumns(no_area_overrides))
    regression = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    return regression.fit(_with_features(examples))


def estimate_rents(
    properties: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Return each property's asking and estimated rent. Estimates are null if ``model`` is None."""
    estimate = lit(None).cast("double")
    if model is not None:
        properties = model.transform(_with_features(properties))
        estimate = clamp(exp("prediction"), *_RENT_BOUNDS)
    return properties.select(
        "nro_propiedad",
        col("valor_arriendo").alias("asking_rent"),
        estimate.alias("estimated_rent"),
    )


def rent_estimate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train and save the rent model, then estimate rents for properties that were never leased."""
    properties = Inputs(spark, data_dir).properties
    warehouse = Warehouse(spark, output_dir)
    model = train_rent_model(properties)
    if model is not None:
        save_model(warehouse, MODEL, model)
        model = LinearRegressionModel.load(get_latest_model_path(warehouse, MODEL))
    return estimate_rents(properties.filter(isnull("fecini_arriendo")), model)
