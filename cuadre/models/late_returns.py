"""Predicting which loans will be returned late.

The model is a logistic regression on loan duration, the student's course and their history of late
returns. Loans with the same features and label are aggregated first, so training iterates over a
small weighted table regardless of the number of loans.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    log,
    log1p,
    rint,
    when,
)

from cuadre.defaults import RUN_DATE
from cuadre.functions.columns import all_of, fill_null
from cuadre.models.convergence import SAFETY_LIMIT, require_convergence
from cuadre.models.store import get_latest_model_path, save_model
from cuadre.operators.skew import join_dimension
from cuadre.reports.library.fines import is_returned_late
from cuadre.sources.inputs import Inputs
from cuadre.sources.staging import stage
from cuadre.sources.warehouse import Warehouse

MODEL = "late_return_model"
HISTORY = "late_return_history"

_NUM_FEATURES = 1024


def _log_loan_days() -> Column:
    """Return the log of the loan duration, binned in 5% steps to keep cardinality low.

    The result is null if either date is missing or the due date precedes the start date.
    """
    days = datediff("fecha_termino", "fecha_inicio")
    return when(days >= 0, rint(log1p(days) * 20) / 20).alias("log_days")


def _late_log_odds(num_loans: Column, num_late: Column) -> Column:
    """Return a student's log odds of a late return, rounded to 0.1.

    Laplace smoothing keeps the value close to 0 for students with few loans.
    """
    return fill_null(
        F.round(log((num_late + 1) / (num_loans - num_late + 1)), 1), 0.0
    ).alias("habit")


def _join_student_features(
    loans: DataFrame, people: DataFrame, history: DataFrame
) -> DataFrame:
    courses = people.select(col("numrun").alias("alumnoid"), "carreraid")
    with_course = join_dimension(loans, courses, "alumnoid", "left")
    return join_dimension(with_course, history, "alumnoid", "left", sample_from=loans)


def _with_features(loans: DataFrame) -> DataFrame:
    raw_features = loans.withColumn("undated", isnull("log_days").cast("double"))
    hasher = FeatureHasher(
        inputCols=["log_days", "undated", "habit", "carreraid"],
        categoricalCols=["carreraid"],
        numFeatures=_NUM_FEATURES,
        outputCol="features",
    )
    return hasher.transform(raw_features)


def build_labelled_outcomes(loans: DataFrame, cutoff: date) -> DataFrame:
    """Label the distinct loan records completed before ``cutoff``, with counts in ``weight``."""
    date_cols = ("fecha_inicio", "fecha_termino", "fecha_entrega")
    return (
        loans.filter(all_of(col(name) < cutoff for name in date_cols))
        .distinct()
        .groupBy(
            "alumnoid", _log_loan_days(), is_returned_late().cast("int").alias("label")
        )
        .agg(count("*").alias("weight"))
    )


def build_student_history(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.filter(isnotnull("alumnoid"))
        .groupBy("alumnoid")
        .agg(
            F.sum("weight").alias("loans"),
            F.sum(col("weight") * col("label")).alias("late"),
        )
    )


def train_risk_model(
    outcomes: DataFrame, people: DataFrame, history: DataFrame
) -> LogisticRegressionModel:
    """Fit the model, using leave-one-out student history to avoid target leakage."""
    late_log_odds = _late_log_odds(col("loans") - 1, col("late") - col("label"))
    grouped = (
        _join_student_features(outcomes, people, history)
        .groupBy("log_days", "carreraid", late_log_odds, "label")
        .agg(F.sum("weight").alias("weight"))
    )
    # One synthetic example per class keeps the fit defined on empty or single-class data.
    synthetic = outcomes.sparkSession.sql(
        "VALUES (0, 1), (1, 1) AS imagined(label, weight)"
    )
    examples = _with_features(
        stage(grouped.unionByName(synthetic, allowMissingColumns=True))
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=SAFETY_LIMIT
    )
    model = regression.fit(examples)
    require_convergence("logistic regression", model.summary.totalIterations)
    return model


def score_loans(
    loans: DataFrame,
    people: DataFrame,
    history: DataFrame,
    model: LogisticRegressionModel,
) -> DataFrame:
    """Return each loan's highest late probability across its records. Return dates are not used."""
    records = _join_student_features(
        loans.select("prestamoid", "alumnoid", _log_loan_days()), people, history
    )
    raw_features = records.withColumn(
        "habit", _late_log_odds(col("loans"), col("late"))
    )
    return (
        model.transform(_with_features(raw_features))
        .groupBy("prestamoid")
        .agg(F.max(vector_to_array(col("probability"))[1]).alias("late_probability"))
    )


def late_return_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Train the model on prior years, save it, and score the current year's loans."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    year_start = date(run_date.year, 1, 1)
    outcomes = stage(build_labelled_outcomes(inputs.loans, year_start))
    history = warehouse.table(HISTORY).publish(build_student_history(outcomes))
    save_model(warehouse, MODEL, train_risk_model(outcomes, inputs.people, history))

    model = LogisticRegressionModel.load(get_latest_model_path(warehouse, MODEL))
    current_year_loans = inputs.loans.filter(col("fecha_inicio") >= year_start)
    return score_loans(current_year_loans, inputs.people, history, model)
