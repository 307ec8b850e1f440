"""End-to-end pipeline that trains an open model and builds an audience from raw CSV exports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from modelyard.operators.audiences import THRESHOLD, select_audience
from modelyard.operators.boosting.fit import REGIONAL
from modelyard.plans.campaigns.audiences import (
    EXPORT_COLUMNS,
    export_audience,
    make_model_scorer,
)
from modelyard.plans.campaigns.examples import (
    ALL_PRODUCTS_CATEGORY,
    PROFILE_KEY,
    CampaignData,
    ProductCatalogue,
    build_profiles,
    build_example_counts,
)
from modelyard.plans.campaigns.open_model import model_store, train_open_model
from modelyard.session import map_concurrently
from modelyard.sources.campaign_files import read_campaign_folder
from modelyard.sources.csv_files import read_csv
from modelyard.sources.folders import materialise, scratch_table


@dataclass(frozen=True)
class ExportPaths:
    """Paths to the CSV exports. Disable ``line_breaks`` if no value is multiline, so Spark can split large files."""

    campaign_folder: str
    scores_path: str
    members_path: str
    line_breaks: bool = True

    def read(
        self,
        spark: SparkSession,
        catalogue: ProductCatalogue,
        training_campaigns: Sequence[str],
    ) -> CampaignData:
        """Parse the files once. They have no ID columns, so surrogate keys are assigned in read order."""
        numeric_ddl = ", ".join(
            f"`{name}` double" for name in (*catalogue.products, "recency")
        )
        scores_schema = StructType.fromDDL(f"email string, {numeric_ddl}")
        members_schema = StructType.fromDDL(
            "full_name string, email string, epaper double"
        )
        raw_sends = read_campaign_folder(spark, self.campaign_folder, self.line_breaks)
        tables = {
            "send_id": raw_sends.select("email", "campaign", "opened"),
            "row_id": read_csv(
                spark,
                self.scores_path,
                scores_schema,
                scores_schema.names,
                self.line_breaks,
            ),
            "member_id": read_csv(
                spark,
                self.members_path,
                members_schema,
                members_schema.names,
                self.line_breaks,
            ),
        }

        def add_surrogate_key(key: str) -> DataFrame:
            return scratch_table(
                tables[key].withColumn(key, monotonically_increasing_id())
            )

        sends, *customer_tables = map_concurrently(spark, add_surrogate_key, tables)
        return CampaignData(
            sends,
            build_profiles(*customer_tables, catalogue),
            training_campaigns,
            catalogue,
        )


def build_audience_from_files(
    spark: SparkSession,
    exports: ExportPaths,
    products: Sequence[str],
    display_names: Mapping[str, str],
    training_campaigns: Sequence[str],
    output: str,
    max_recency: float = 1000,
    min_open_prob: float = 50,
) -> DataFrame:
    """Train and save an open model on the given products, then export customers above ``min_open_prob``.

    Writes the ``train_open_model`` outputs and the ``audience`` as CSV in rank order. Returns every opted-in,
    recently active customer with their ``open_prob``, a ``listed`` flag and the training example count
    (``train_examples``).
    """
    data = exports.read(
        spark, ProductCatalogue(products, display_names), training_campaigns
    )
    store = model_store(spark, output)
    train_open_model(data, ALL_PRODUCTS_CATEGORY, store, output, method=REGIONAL)
    example_count = (
        build_example_counts(data.training_sends, data.profiles)
        .agg(F.sum("copies"))
        .first()[0]
    )

    eligible = data.profiles.filter(col("opted_in") & (col("recency") < max_recency))
    scored = make_model_scorer(store, data.catalogue)(eligible, ALL_PRODUCTS_CATEGORY)
    scored = materialise(
        scored.select(*PROFILE_KEY, *EXPORT_COLUMNS, "open_prob", "recency")
    )
    audience = select_audience(
        scored, PROFILE_KEY, THRESHOLD, max_recency, min_open_prob
    )
    export_audience(audience, f"{output}/audience")
    return scored.select(
        "full_name", "email", "recency", "interested_product", "open_prob"
    ).withColumns(
        {
            "listed": col("open_prob") > min_open_prob,
            "train_examples": lit(example_count).cast("long"),
        }
    )
