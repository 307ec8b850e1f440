"""Build campaign audiences from rule-based scores, the open model, imputed scores or a request table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, isnull, lit, struct

from modelyard.operators.audiences import (
    HEADCOUNT,
    THRESHOLD,
    select_audiences,
    request_validation_error,
    rule_based_open_prob,
    select_audience,
)
from modelyard.operators.skew import salted_join
from modelyard.operators.unions import union_by_name
from modelyard.plans.campaigns.examples import (
    PROFILE_KEY,
    CampaignData,
    ProductCatalogue,
    user_profiles,
)
from modelyard.plans.campaigns.open_model import (
    ensure_open_models,
    load_open_model,
    model_store,
    with_open_prob,
)
from modelyard.plans.recommenders.scores import complete_scores, read_score_sources
from modelyard.sources.csv_files import write_csv
from modelyard.sources.folders import materialise, new_output_folder
from modelyard.sources.model_store import ModelStore
from modelyard.sources.tables import CATEGORIES, read_table

EXPORT_COLUMNS = ["full_name", "email", "interested_product"]
LIST_COLUMNS = [*PROFILE_KEY, "list_rank", *EXPORT_COLUMNS, "open_prob"]

# Takes profiles and a category, and adds the columns ``interested_product`` and ``open_prob``.
AudienceScorer = Callable[[DataFrame, str], DataFrame]


def export_audience(audience: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write name, email and product as 'csv' or 'json', sorted by rank across part files in filename order."""
    ordered = audience.orderBy("list_rank").select(*EXPORT_COLUMNS)
    if file_format == "csv":
        write_csv(ordered, path)
    elif file_format == "json":
        ordered.write.json(path, ignoreNullFields=False)
    else:
        raise ValueError(f"lists are exported as 'csv' or 'json', not {file_format!r}")


def make_rule_scorer(
    catalogue: ProductCatalogue = ProductCatalogue(),
) -> AudienceScorer:
    """Return a scorer that applies the category's fixed scoring rule."""

    def score(profiles: DataFrame, category: str) -> DataFrame:
        with_product = profiles.withColumn(
            "interested_product", catalogue.interest(category)
        )
        return with_product.withColumn(
            "open_prob", rule_based_open_prob(catalogue.products_of(category))
        )

    return score


def make_model_scorer(
    store: ModelStore, catalogue: ProductCatalogue = ProductCatalogue()
) -> AudienceScorer:
    """Return a scorer that loads and applies the category's latest saved model on each call."""

    def score(profiles: DataFrame, category: str) -> DataFrame:
        scored = with_open_prob(profiles, load_open_model(store, category)).drop(
            "predicted"
        )
        return scored.withColumn("interested_product", catalogue.interest(category))

    return score


def build_rule_audience(
    profiles: DataFrame,
    category: str,
    method: str,
    output: str,
    file_format: str = "csv",
    catalogue: ProductCatalogue = ProductCatalogue(),
    **criteria: float,
) -> DataFrame:
    """Select and export an audience using rule-based scores. ``criteria`` are passed to ``select_audience``."""
    customers = make_rule_scorer(catalogue)(profiles.filter("opted_in"), category)
    candidates = customers.select(*PROFILE_KEY, *EXPORT_COLUMNS, "open_prob", "recency")
    audience = materialise(
        select_audience(candidates, PROFILE_KEY, method, **criteria).select(
            *LIST_COLUMNS
        )
    )
    export_audience(audience, f"{output}/{category}_{method}", file_format)
    return audience


def build_model_audiences(
    data: CampaignData,
    category: str,
    methods: Sequence[str],
    store: ModelStore,
    output: str,
    **criteria: float,
) -> DataFrame:
    """Select and export one audience per method using the category's saved model, training it if missing."""
    ensure_open_models(data, store, [category])
    customers = make_model_scorer(store, data.catalogue)(
        data.profiles.filter("opted_in"), category
    )
    scored = materialise(
        customers.select(*PROFILE_KEY, *EXPORT_COLUMNS, "open_prob", "recency")
    )
    audiences = []
    for method in methods:
        audience = select_audience(scored, PROFILE_KEY, method, **criteria)
        audiences.append(
            materialise(
                audience.select(lit(method).alias("list_method"), *LIST_COLUMNS)
            )
        )
        export_audience(audiences[-1], f"{output}/{category}_{method}")
    return union_by_name(audiences)


def build_predicted_audience(
    completed_scores: DataFrame,
    members: DataFrame,
    category: str,
    output: str,
    max_recency: float = 1000,
    headcount: int = 5000,
    catalogue: ProductCatalogue = ProductCatalogue(),
) -> DataFrame:
    """Select and export a top-N audience from predicted scores, so missing scores don't penalise customers."""
    opted_in = members.filter(col("epaper") == 1).select(
        "member_id", "full_name", "email"
    )
    joined = salted_join(opted_in, completed_scores, ["email"], ["member_id"])
    customers = make_rule_scorer(catalogue)(joined, category)
    detail_columns = [
        "full_name",
        "email",
        "recency",
        "open_prob",
        "interested_product",
    ]
    audience = select_audience(
        customers.select("member_id", *detail_columns),
        ["member_id"],
        HEADCOUNT,
        max_recency,
        headcount=headcount,
    )
    audience = materialise(audience.select("member_id", "list_rank", *detail_columns))
    export_audience(audience, f"{output}/{category}_{HEADCOUNT}")
    return audience


def process_audience_requests(
    requests: DataFrame,
    profiles: DataFrame,
    output: str,
    scorer: AudienceScorer = make_rule_scorer(),
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Deduplicate and validate requests, then build an audience for each valid one using ``scorer``.

    Writes ``lists`` as JSON partitioned by ``request_id``, and invalid requests to ``rejected`` with a reason.
    """
    validated = materialise(
        requests.distinct().withColumn("reason", request_validation_error(categories))
    )
    validated.filter(isnotnull("reason")).write.json(
        f"{output}/rejected", ignoreNullFields=False
    )
    scored = profiles.filter("opted_in")
    score_columns = [f"_scores_{i}" for i in range(len(categories))]
    for name, category in zip(score_columns, categories):
        scores = struct(
            lit(category).alias("product_category"), "interested_product", "open_prob"
        )
        scored = scorer(scored, category).select(*scored.columns, scores.alias(name))
    customers = scored.select(
        *PROFILE_KEY, "full_name", "email", "recency", inline(array(*score_columns))
    )
    valid_requests = validated.filter(isnull("reason"))
    audiences = select_audiences(valid_requests, customers, PROFILE_KEY).select(
        "request_id", *LIST_COLUMNS
    )
    ordered = audiences.sortWithinPartitions("request_id", "list_rank")
    ordered.write.partitionBy("request_id").json(
        f"{output}/lists", ignoreNullFields=False
    )
    return audiences


def audience_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select opted-in, recently active customers with a rule-based news open probability above 50%."""
    output = new_output_folder(spark, "audience_threshold")
    return build_rule_audience(
        user_profiles(spark, data_dir),
        "news",
        THRESHOLD,
        output,
        "json",
        min_open_prob=50,
    )


def audience_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 500 opted-in, recently active customers by rule-based book score."""
    output = new_output_folder(spark, "audience_headcount")
    return build_rule_audience(
        user_profiles(spark, data_dir), "book", HEADCOUNT, output, headcount=500
    )


def audience_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all audience requests in a single batch."""
    output = new_output_folder(spark, "audience_request_batch")
    return process_audience_requests(
        read_table(spark, data_dir, "audience_requests"),
        user_profiles(spark, data_dir),
        output,
    )


def campaign_audience_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export two news audiences scored by the open model: open probability above 55%, and the top 500."""
    output = new_output_folder(spark, "campaign_audience_export")
    data = CampaignData.read(spark, data_dir)
    store = model_store(spark, output)
    return build_model_audiences(
        data,
        "news",
        [THRESHOLD, HEADCOUNT],
        store,
        output,
        min_open_prob=55,
        headcount=500,
    )


def completed_score_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute customer scores with the factor model, then select the top 5,000 for a news campaign."""
    output = new_output_folder(spark, "completed_score_audience")
    completed_scores = complete_scores(*read_score_sources(spark, data_dir), output)
    return build_predicted_audience(
        completed_scores, read_table(spark, data_dir, "members"), "news", output
    )
