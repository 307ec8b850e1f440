"""Merging, scaling, imputation and matrix completion for the customer-by-product scores."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.factors.model import FactorModel
from modelyard.operators.factors.wide_fit import fit_wide_factors
from modelyard.operators.imputation import impute
from modelyard.operators.scaling import compute_column_bounds, scale_columns
from modelyard.operators.score_tables import merge_scores, unpivot_scores
from modelyard.sources.csv_files import read_csv, write_csv
from modelyard.sources.folders import new_output_folder, store_table
from modelyard.sources.tables import (
    ALL_PRODUCTS,
    PURCHASE_PRODUCTS,
    SCHEMAS,
    read_table,
)

PROFILE_COLUMNS = (*PURCHASE_PRODUCTS, "recency")
REQUIRED_COLUMNS = ("email", "recency")


def merge_score_files(
    spark: SparkSession,
    purchase_path: str,
    register_path: str,
    output_dir: str,
    multiline: bool = True,
) -> DataFrame:
    """Merge the purchase and sign-up CSV exports into one CSV with a row per customer.

    Pass ``multiline=False`` if no email contains a line break, so that Spark can split large files across tasks.
    """
    purchases = read_csv(
        spark, purchase_path, SCHEMAS["purchase_scores"], REQUIRED_COLUMNS, multiline
    )
    sign_ups = read_csv(
        spark, register_path, SCHEMAS["register_scores"], REQUIRED_COLUMNS, multiline
    )
    merged = merge_scores([purchases, sign_ups], ALL_PRODUCTS)
    write_csv(merged, f"{output_dir}/merged_scores")
    return read_csv(
        spark, f"{output_dir}/merged_scores", merged.schema, line_breaks=multiline
    )


def complete_scores(
    purchases: DataFrame,
    sign_ups: DataFrame,
    output_dir: str,
    rank: int = 100,
    reg_param: float = 0.1,
) -> DataFrame:
    """Predict every customer's score for every product, whether observed or not.

    Writes ``merged_scores``, the model ``weights`` and a ``predictions`` CSV, and returns the
    predictions read back from that CSV.
    """
    spark = purchases.sparkSession
    merged = store_table(
        merge_scores([purchases, sign_ups], ALL_PRODUCTS), f"{output_dir}/merged_scores"
    )
    fit_wide_factors(merged, "email", ALL_PRODUCTS, rank, reg_param).save(
        spark, f"{output_dir}/weights"
    )
    model = FactorModel.load(spark, f"{output_dir}/weights")
    predictions = model.complete(
        merged.select("email", "recency"), "email", ALL_PRODUCTS
    )
    write_csv(
        predictions.select(*merged.columns), f"{output_dir}/predictions", decimals=15
    )
    return read_csv(spark, f"{output_dir}/predictions", merged.schema)


def read_score_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the purchase and sign-up score tables."""
    return [
        read_table(spark, data_dir, "purchase_scores"),
        read_table(spark, data_dir, "register_scores"),
    ]


def score_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both score sources, fit a factor model and predict a score for every customer-product pair."""
    return complete_scores(
        *read_score_sources(spark, data_dir),
        new_output_folder(spark, "score_completion"),
    )


def observed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the merged scores to one row per observed customer-product pair."""
    merged = merge_scores(read_score_sources(spark, data_dir), ALL_PRODUCTS)
    unpivoted = unpivot_scores(merged, ["email", "recency"], ALL_PRODUCTS)
    return unpivoted.select("email", "product", "score", "recency")


def score_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale every numeric profile column to [0, 1], and save the bounds for inversion."""
    scores = read_table(spark, data_dir, "purchase_scores").select(
        "row_id", *PROFILE_COLUMNS
    )
    output_dir = new_output_folder(spark, "score_minmax")
    return scale_columns(
        scores,
        store_table(
            compute_column_bounds(scores, PROFILE_COLUMNS), f"{output_dir}/bounds"
        ),
    )


def profile_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing scores and recency from the other profile columns, dropping rows with a null email."""
    scores = read_table(spark, data_dir, "purchase_scores").dropna(subset="email")
    return impute(scores.select("row_id", *PROFILE_COLUMNS), PROFILE_COLUMNS)
