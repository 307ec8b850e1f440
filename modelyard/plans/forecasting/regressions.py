"""Linear and quadratic regressions on the customer scores and the monthly series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, year

from modelyard.functions.adam import AdamOptimizer
from modelyard.functions.numeric import is_finite
from modelyard.operators.regression import (
    trace_gradient_descent,
    fit_least_squares,
    gradient_descent_optimiser,
)
from modelyard.operators.scaling import compute_column_bounds, scale_columns
from modelyard.operators.series import get_latest_amounts, series_window
from modelyard.sources.tables import read_table

INITIAL_WEIGHT = 50.0
LEARNING_RATE = 0.1


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the weekly news score on the daily news score."""
    scores = read_table(spark, data_dir, "purchase_scores")
    return fit_least_squares(scores, {"slope": col("news_daily")}, col("news_weekly"))


def quadratic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic trend to each monthly series as a function of calendar months since its start."""
    month_index = year("month_start") * 12 + month("month_start")
    amounts = get_latest_amounts(read_table(spark, data_dir, "monthly_series"))
    with_age = amounts.withColumn(
        "age", (month_index - F.min(month_index).over(series_window())).cast("double")
    )
    return fit_least_squares(
        with_age,
        {"w1": col("age") ** 2, "w2": col("age")},
        col("amount"),
        by=["series_id"],
    )


def multiple_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of customer recency on one score from each category."""
    features = {
        "w1": col("news_daily"),
        "w2": col("book_novel"),
        "w3": col("course_code"),
    }
    return fit_least_squares(
        read_table(spark, data_dir, "purchase_scores"), features, col("recency")
    )


def linear_descent_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model with 2,000 gradient descent steps and record every step."""
    both_finite = is_finite("news_daily") & is_finite("news_weekly")
    scores = read_table(spark, data_dir, "purchase_scores").filter(both_finite)
    scaled = scale_columns(scores, compute_column_bounds(scores, ["news_daily"]))
    features = {"slope": col("news_daily")}
    return trace_gradient_descent(
        scaled,
        features,
        col("news_weekly"),
        gradient_descent_optimiser(LEARNING_RATE),
        2000,
        INITIAL_WEIGHT,
    )


def quadratic_adam_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quadratic model with 8,000 Adam steps and record every step."""
    scores = read_table(spark, data_dir, "purchase_scores")
    features = {"w1": col("news_daily") ** 2, "w2": col("news_daily")}
    return trace_gradient_descent(
        scores,
        features,
        col("recency"),
        AdamOptimizer(LEARNING_RATE),
        8000,
        INITIAL_WEIGHT,
    )
