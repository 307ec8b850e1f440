"""Jobs that run the corpus operators with default settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    sha2,
    size,
    transform,
)

from modelyard.llm.bpe import BytePairCodec
from modelyard.llm.exact_dedup import Deduplicator
from modelyard.llm.fixity import audit_replicas
from modelyard.llm.graph_search import GraphIndex
from modelyard.llm.hard_negatives import mine_hard_negatives
from modelyard.llm.line_dedup import drop_repeated_lines
from modelyard.llm.near_dedup import SimilaritySettings, near_duplicate_groups
from modelyard.llm.packing import pack_documents
from modelyard.llm.quality_classifier import train_quality_model
from modelyard.llm.quality_rules import apply_quality_rules
from modelyard.llm.secret_scan import BASE_KINDS, SecretScanner, samples_from_corpus
from modelyard.llm.settings import in_small_batches
from modelyard.llm.spelling import group_spellings, word_occurrences
from modelyard.llm.tables import labelled_sample, read_corpus, table_path
from modelyard.llm.toxicity import (
    CATEGORY_SEEDS,
    ToxicityChain,
    train_chain,
    add_weak_category_labels,
)
from modelyard.operators.skew import ensure_min_partitions
from modelyard.sources.folders import list_folder, new_output_folder, scratch_path

# Vocabulary files, relative to TOKENIZER_DIR.
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Sample one in N embeddings by id as mining anchors or search queries.
ROWS_PER_ANCHOR = 100
ROWS_PER_QUERY = 50


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repetitions, and assess its quality after line cleaning."""
    verdicts = apply_quality_rules(ensure_min_partitions(read_corpus(spark, data_dir)))
    return verdicts.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "clean_text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles overlap by 85% or more."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir),
        SimilaritySettings(shingle_words=3, min_percent=85),
    )


def archive_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit web archive replicas against each other. Each subdirectory of ``archives`` is one replica."""
    entries = list_folder(spark, f"{data_dir}/archives")
    replicas = {
        name: f"{data_dir}/archives/{name}"
        for name, _, is_folder in entries
        if is_folder
    }
    return audit_replicas(spark, replicas)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication on the documents, keeping the largest id among identical texts."""
    deduplicator = Deduplicator(
        spark, table_path(data_dir, "documents"), scratch_path(spark, "deduplication")
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return (
        deduplicator.catch_up()
        .groups()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every line that is within one word edit of an earlier line in the corpus."""
    return drop_repeated_lines(read_corpus(spark, data_dir))


@in_small_batches
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on an 80% split of the labels, and score all documents."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    scored = train_quality_model(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= 0.3).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenised documents into sequences of 1,024 tokens."""
    return pack_documents(read_corpus(spark, data_dir), PACKING_TOKENIZER)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document: matches of known patterns, and random-looking tokens."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_corpus(spark, data_dir)
    return (
        SecretScanner.train(samples_from_corpus(docs))
        .scan(docs)
        .select(
            "doc_id",
            *[
                size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in BASE_KINDS
            ],
            sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
            format_spans(col("spans")).alias("spans"),
        )
    )


@in_small_batches
def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE, and return digests of the token ids and decoded text."""
    codec = BytePairCodec.from_ranks(spark, MULTILINGUAL_RANKS)
    return codec.round_trip(read_corpus(spark, data_dir)).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_chain(
    spark: SparkSession, data_dir: str, max_rows: int = 20_000
) -> ToxicityChain:
    """Train a classifier chain with final label ``toxic`` on at most ``max_rows`` labelled documents."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    sample = labelled_sample(docs, labels, ["toxic"], max_rows, seed=0)
    return train_chain(add_weak_category_labels(sample), [*CATEGORY_SEEDS, "toxic"])


@in_small_batches
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's insult, contempt and toxicity probabilities, and its predicted label."""
    return toxicity_chain(spark, data_dir).score(read_corpus(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling that is one or more edits away."""
    return group_spellings(word_occurrences(read_corpus(spark, data_dir)))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine hard negatives, using every hundredth embedding as an anchor."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, col("vec_id") % ROWS_PER_ANCHOR == 0)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a graph index of all embeddings, and find the five nearest neighbours of every fiftieth one."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    index = GraphIndex.build(
        embeddings, f"{new_output_folder(spark, 'nearest_embeddings')}/index"
    )
    return index.search(embeddings.filter(col("vec_id") % ROWS_PER_QUERY == 0))
