"""Build customer profiles and join them to historical campaign sends to produce labelled examples.

Joins use an exact match on email, so duplicate emails fan out into multiple rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from modelyard.functions.numeric import finite_columns
from modelyard.operators import metrics
from modelyard.operators.audiences import get_category_products, interested_product
from modelyard.operators.skew import salted_join
from modelyard.sources.campaign_files import label_sends, read_campaign_folder
from modelyard.sources.folders import store_table
from modelyard.sources.tables import PURCHASE_PRODUCTS, read_table

# Name prefixes of the training campaigns; all other campaigns are held out for validation.
TRAINING_CAMPAIGNS = ("2024",)

PROFILE_KEY = ["row_id", "member_id"]
EXAMPLE_KEY = ["send_id", *PROFILE_KEY]

# Special category that includes every product in the catalogue.
ALL_PRODUCTS_CATEGORY = "all"


@dataclass(frozen=True)
class ProductCatalogue:
    """Product score columns and their optional display ``names`` for audience exports."""

    products: Sequence[str] = PURCHASE_PRODUCTS
    names: Mapping[str, str] | None = None

    def products_of(self, category: str) -> list[str]:
        """Return the score columns for a category."""
        if category == ALL_PRODUCTS_CATEGORY:
            return list(self.products)
        return get_category_products(self.products, category)

    def features(self, category: str) -> list[str]:
        """Return the feature columns for a category's open model: its product scores and recency."""
        return [*self.products_of(category), "recency"]

    def interest(self, category: str) -> Column:
        """Return the name of the customer's highest-scoring product in the category."""
        return interested_product(self.products_of(category), self.names)


@dataclass(frozen=True)
class CampaignData:
    """Labelled campaign ``sends`` and customer ``profiles``."""

    sends: DataFrame
    profiles: DataFrame
    training_campaigns: Sequence[str] = TRAINING_CAMPAIGNS
    catalogue: ProductCatalogue = ProductCatalogue()

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        training_campaigns: Sequence[str] = TRAINING_CAMPAIGNS,
    ) -> Self:
        """Read the sends, purchase scores and members with their declared schemas."""
        sends = label_sends(read_table(spark, data_dir, "campaign_sends"))
        return cls(
            sends.select("send_id", "email", "campaign", "opened"),
            user_profiles(spark, data_dir),
            training_campaigns,
        )

    def is_training(self) -> Column:
        """Return a predicate that matches sends from training campaigns."""
        return reduce(
            or_,
            (col("campaign").startswith(prefix) for prefix in self.training_campaigns),
            lit(False),
        )

    @property
    def training_sends(self) -> DataFrame:
        """Sends from the training campaigns."""
        return self.sends.filter(self.is_training())

    @property
    def validation_sends(self) -> DataFrame:
        """Sends from the held-out campaigns."""
        return self.sends.filter(~self.is_training())


def build_profiles(
    scores: DataFrame,
    members: DataFrame,
    catalogue: ProductCatalogue = ProductCatalogue(),
) -> DataFrame:
    """Left join scores to members on email to add name and opt-in status, dropping null emails."""
    scores = scores.dropna(subset="email")
    members = members.dropna(subset="email")
    joined = salted_join(
        scores, members, ["email"], ["row_id"], "left", spread_lookup_by=["member_id"]
    )
    opted_in = col("epaper").eqNullSafe(1).alias("opted_in")
    return joined.select(
        *PROFILE_KEY,
        "email",
        "full_name",
        opted_in,
        *finite_columns([*catalogue.products, "recency"]),
    )


def build_examples(sends: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join sends to profiles with a non-null recency on email, returning one row per matching pair.

    Both sides are salted because placeholder addresses heavily skew the join key in sends and profiles.
    """
    sends = sends.dropna(subset="email")
    valid_profiles = profiles.dropna(subset="recency")
    return salted_join(
        sends, valid_profiles, ["email"], ["send_id"], spread_lookup_by=PROFILE_KEY
    )


def build_example_counts(sends: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return pre-aggregated ``build_examples`` rows: one per profile and label, with the count in ``copies``."""
    send_counts = sends.groupBy("email", "opened").agg(count("*").alias("copies"))
    return salted_join(
        profiles.dropna(subset="recency"), send_counts, ["email"], PROFILE_KEY
    )


def ingest_campaign_files(
    spark: SparkSession, folder: str, output: str, multiline: bool = True
) -> DataFrame:
    """Ingest a folder of campaign result files from the email tool into a table of labelled sends."""
    return store_table(
        read_campaign_folder(spark, folder, multiline), f"{output}/sends"
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchase scores to members to add each customer's name and email opt-in status."""
    return build_profiles(
        read_table(spark, data_dir, "purchase_scores"),
        read_table(spark, data_dir, "members"),
    )


def campaign_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled examples for the news model, holding out whole campaigns for validation."""
    data = CampaignData.read(spark, data_dir)
    split = when(data.is_training(), "train").otherwise("validate").alias("side")
    examples = build_examples(data.sends, data.profiles)
    return examples.select(
        *EXAMPLE_KEY, "campaign", split, "opened", *data.catalogue.features("news")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened and unopened training examples and compute the weights that balance the classes."""
    data = CampaignData.read(spark, data_dir)
    return metrics.compute_class_weights(
        build_example_counts(data.training_sends, data.profiles),
        "opened",
        col("copies"),
    )
