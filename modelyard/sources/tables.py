"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

CATEGORIES = ("news", "book", "course")

PURCHASE_PRODUCTS = (
    "news_daily",
    "news_weekly",
    "news_audio",
    "news_other",
    "book_novel",
    "book_guide",
    "book_kids",
    "book_other",
    "course_code",
    "course_design",
    "course_bookkeeping",
    "course_other",
)

REGISTER_PRODUCTS = (
    "forum_summit",
    "course_code",
    "course_design",
    "course_bookkeeping",
    "course_other",
    "news_daily",
    "news_weekly",
    "news_other",
    "book_novel",
    "book_guide",
    "book_other",
)

ALL_PRODUCTS = tuple(dict.fromkeys(PURCHASE_PRODUCTS + REGISTER_PRODUCTS))


def _double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "purchase_scores": f"row_id bigint, email string, {_double_columns_ddl(PURCHASE_PRODUCTS)}, recency double",
    "register_scores": f"email string, recency double, {_double_columns_ddl(REGISTER_PRODUCTS)}",
    "members": "member_id bigint, full_name string, email string, epaper int, joined_on date",
    "campaign_sends": (
        "send_id bigint, file_name string, full_name string, email string, band string, open_email int"
    ),
    "audience_requests": (
        "request_id bigint, sent_at timestamp, list_method string, product_category string, "
        "max_recency int, min_open_prob int, num_people int"
    ),
    "ratings": "user_id bigint, item_id bigint, rating double",
    "event_sequences": (
        "sequence_id bigint, device_id bigint, logged_at timestamp, event_text string, "
        "side_value double, tag int"
    ),
    "monthly_series": "series_id string, month_start date, amount double, reported_at timestamp",
    "qa_pairs": "pair_id bigint, question string, answer string",
    "token_outputs": (
        "example_id bigint, epoch_no int, batch_id bigint, pos int, target_token int, logits array<float>"
    ),
    "images": (
        "image_id bigint, folder string, subfolder string, "
        "image struct<height: int, width: int, channels: int, pixels: binary>, "
        "content_id bigint, style_id bigint"
    ),
    "encoder_outputs": (
        "subject_id bigint, layer string, prompt string, height int, width int, channels int, "
        "activations array<float>"
    ),
    "image_encoder": "unit_id bigint, bias float, weights array<float>, direction array<float>",
    "style_filters": "layer_id bigint, layer string, patch int, channels int, weights array<float>",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
