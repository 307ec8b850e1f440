"""Line-level deduplication: remove lines that match an earlier line exactly or within a few word edits.

A variant of a line has up to ``max_edits`` gaps. A gap either replaces a deleted word or is inserted between
words to align with a deletion in the other line. Two lines share a variant if and only if they are within the
edit bound, so each line is compared only with the earliest line of each variant. This avoids a quadratic
number of candidate pairs for frequent lines.

A line has about twice as many variants as words, so a prefilter skips lines that cannot have a near
duplicate: by the pigeonhole principle, near duplicates match exactly on at least one of ``max_edits + 1``
segments of their common words. See Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries"
(2007), and Karch, Luxen and Sanders, "Improved Fast Similarity Search in Dictionaries" (2010).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from modelyard.functions.arrays import indices
from modelyard.llm.expressions import WORD_PATTERN, let
from modelyard.llm.tables import select_texts
from modelyard.llm.words import (
    RaggedArray,
    splitmix64_mix,
    iter_bounded_batches,
    word_hashes,
)
from modelyard.operators.ordering import with_position
from modelyard.operators.sieve import bloom_filter_join
from modelyard.operators.skew import lookup_join, salted_join, ensure_min_partitions
from modelyard.sources.folders import materialise, scratch_table

# Base of the polynomial variant hash, and the hash value of a gap. Both are arbitrary odd numbers.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
GAP_HASH = np.uint64(0x2545F4914F6CDD1D)
KEYS_PER_BATCH = 500_000


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 1
) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines``, returning ``doc_id``, ``text`` and line counts per row.

    ``n_lines`` is the original line count; ``n_exact`` and ``n_near`` count the duplicates removed. The text
    becomes empty if it is null or all its lines are removed. Duplicate rows each get the same result. Other
    columns are ignored, and empty input produces an empty result. A Bloom filter lets unchanged documents
    bypass the shuffle.
    """
    duplicates = find_repeated_lines(docs, max_edits, min_words).select(
        "place.*", "edits"
    )
    removals = duplicates.groupBy("document").agg(
        collect_list("line_no").alias("removed"),
        count_if(col("edits") == 0).alias("n_exact"),
        count_if(col("edits") > 0).alias("n_near"),
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(indices(size(lines)), col("removed"))
        return array_join(
            transform(line_numbers, lambda line_no: get(lines, line_no)), "\n"
        )

    lines = split("text", "\n")
    cleaned_text = when(col("removed").isNull(), col("text")).otherwise(
        let(lines, join_remaining_lines)
    )
    return bloom_filter_join(
        _with_document_key(docs),
        scratch_table(removals),
        ["document"],
        "left",
        narrow=False,
    ).select(
        "document.doc_id",
        cleaned_text.alias("text"),
        size(lines).cast("long").alias("n_lines"),
        *[coalesce(name, lit(0)).alias(name) for name in ("n_exact", "n_near")],
    )


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 1
) -> DataFrame:
    """Find every line that is within ``max_edits`` word edits of an earlier line.

    Returns the line's location (``place``), the matching line's location (``earlier``) and their edit
    distance (``edits``).

    An edit inserts, deletes or replaces a word. At least one word must be unchanged, so "yes" is not a
    duplicate of "no". Whitespace between words is ignored, and lines without words are never duplicates.
    The earlier line may itself be a duplicate. Long lines are not truncated; a line of n words has about
    (2n) ** ``max_edits`` variants. Lines with fewer than ``min_words`` words are only matched exactly.

    Locations are ordered by document id (nulls first), then text hash, then line number.
    Rows with the same id and text are treated as one document.
    """
    if min(max_edits, min_words) < 1:
        raise ValueError("max_edits and min_words must be at least 1")
    lines = (
        ensure_min_partitions(_with_document_key(docs))
        .select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(col("line").rlike(WORD_PATTERN))
        .select(struct("document", "line_no").alias("place"), "line")
    )
    fingerprints = scratch_table(_summarise(lines, max_edits, min_words))
    first_occurrences = fingerprints.groupBy("digest").agg(
        F.min("place").alias("earlier"), count("*").alias("copies")
    )
    first_occurrences = materialise(
        first_occurrences.filter(col("copies") > 1).drop("copies")
    )
    joined = lookup_join(fingerprints, first_occurrences, ["digest"], ["place"], "left")
    is_duplicate = coalesce(col("place") != col("earlier"), lit(False))

    candidates = with_position(
        _find_lines_sharing_segment(joined.filter(~is_duplicate)), ["place"]
    ).drop("group_size")
    candidates = scratch_table(
        bloom_filter_join(lines, materialise(candidates), ["place"]).distinct()
    )
    exact_duplicates = (
        joined.filter(is_duplicate)
        .select("place", "earlier", lit(0).alias("edits"))
        .distinct()
    )
    return exact_duplicates.union(_find_near_duplicate_lines(candidates, max_edits))


def _with_document_key(docs: DataFrame) -> DataFrame:
    document_key = struct("doc_id", xxhash64("text").alias("version"))
    return select_texts(docs).select(document_key.alias("document"), "text")


def _summarise(lines: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "line"):
            words = word_hashes(batch["line"])
            digests = pa.array(map(xxhash.xxh3_128_digest, words.each()), pa.binary())
            segment_keys = _segment_keys(words, max_edits, min_words).to_lists(np.int64)
            yield pa.record_batch(
                [batch["place"], digests, segment_keys],
                ["place", "digest", "stretches"],
            )

    place_type = lines.schema["place"].dataType.simpleString()
    return lines.mapInArrow(
        fingerprint_batches, f"place {place_type}, digest binary, stretches array<long>"
    )


def _segment_keys(words: RaggedArray, max_edits: int, min_words: int) -> RaggedArray:
    """Hash each line's segments at every possible offset, for 0 to ``max_edits`` deleted words."""
    prefix_sums = np.cumsum(np.pad(words.values, (1, max_edits)))
    has_min_words = words.counts >= min_words
    starts = words.offsets()[:-1][has_min_words]
    lengths = words.counts[has_min_words]
    n_segments = max_edits + 1
    keys = []
    for n_deleted in range(n_segments):
        n_common = np.maximum(lengths - n_deleted, 0)
        for segment in range(n_segments):
            begin, end = (
                starts + n_common * segment // n_segments,
                starts + n_common * (segment + 1) // n_segments,
            )
            shifts = (
                [0]
                if segment == 0
                else [n_deleted] if segment == max_edits else range(n_deleted + 1)
            )
            segment_salt = splitmix64_mix(
                (n_common * n_segments + segment).astype(np.uint64)
            )
            keys += [
                prefix_sums[end + shift] - prefix_sums[begin + shift] + segment_salt
                for shift in shifts
            ]
    return RaggedArray(np.column_stack(keys).ravel(), has_min_words * len(keys))


def _find_lines_sharing_segment(fingerprints: DataFrame) -> DataFrame:
    segments = fingerprints.select("place", explode("stretches").alias("stretch"))
    shared_segments = materialise(
        segments.groupBy("stretch").count().filter(col("count") > 1).drop("count")
    )
    return (
        lookup_join(segments, shared_segments, ["stretch"], ["place"])
        .select("place")
        .distinct()
    )


def _variant_keys(words: np.ndarray, edits: int) -> Iterator[np.ndarray]:
    """Yield the hashes of a line's variants. Prefix sums make each placement of the last gap O(1) to hash."""
    if edits > 1:
        for i in range(len(words) + 1):
            for suffix in (words[i:], words[i + 1 :]):
                yield from _variant_keys(
                    np.concatenate([words[:i], [GAP_HASH], suffix]), edits - 1
                )
        return
    powers = np.full(len(words) + 1, HASH_BASE).cumprod()
    prefix_hashes = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])]
    )
    suffix_hashes = prefix_hashes[-1] - prefix_hashes
    prefix_with_gap = prefix_hashes + GAP_HASH * powers
    yield np.concatenate(
        [
            prefix_with_gap[:-1] + suffix_hashes[1:],
            prefix_with_gap + suffix_hashes * HASH_BASE,
        ]
    )


def _generate_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    gap_only_hashes = GAP_HASH * np.full(max_edits, HASH_BASE).cumprod().cumsum()

    def to_record_batch(positions: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
        line_positions = np.repeat(positions, [len(chunk) for chunk in keys])
        variants = np.concatenate(keys)
        has_words = ~np.isin(variants, gap_only_hashes)
        return pa.record_batch(
            [line_positions[has_words], variants[has_words].view(np.int64)],
            ["position", "variant"],
        )

    def iter_variant_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        positions, keys, n_buffered = [], [], 0
        for batch in iter_bounded_batches(batches, "line"):
            for position, words in zip(
                batch["position"].to_numpy(), word_hashes(batch["line"]).each()
            ):
                for chunk in _variant_keys(words, max_edits):
                    positions.append(position)
                    keys.append(chunk)
                    n_buffered += len(chunk)
                    if n_buffered >= KEYS_PER_BATCH:
                        yield to_record_batch(positions, keys)
                        positions, keys, n_buffered = [], [], 0
        if n_buffered:
            yield to_record_batch(positions, keys)

    return ensure_min_partitions(lines.select("position", "line")).mapInArrow(
        iter_variant_batches, "position long, variant long"
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Join distinct lines on variant hash, and verify the edit distance to each variant's earliest line."""
    variants = scratch_table(_generate_variants(lines, max_edits))
    position_ranges = variants.groupBy("variant").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    shared_variants = materialise(
        position_ranges.filter(col("first") < col("last")).drop("last")
    )
    variant_matches = lookup_join(
        variants, shared_variants, ["variant"], ["position"]
    ).filter(col("first") < col("position"))
    candidate_pairs = materialise(
        variant_matches.select("position", "first").distinct()
    )

    earlier_lines = lines.select("position", "place", "line").toDF(
        "first", "earlier", "earlier_line"
    )
    line_pairs = salted_join(
        candidate_pairs.join(lines, "position"),
        earlier_lines,
        ["first"],
        ["position"],
        keys_from=candidate_pairs,
    )

    @arrow_udf("int")
    def edit_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        text_pairs = zip(
            left.cast(pa.binary()).to_pylist(), right.cast(pa.binary()).to_pylist()
        )
        return pa.array(
            [
                word_edit_distance(a.split(), b.split(), max_edits)
                for a, b in text_pairs
            ],
            pa.int32(),
        )

    distances = line_pairs.select(
        "place", "earlier", edit_distance("line", "earlier_line").alias("edits")
    )
    earliest_match = F.min(when(col("edits") <= max_edits, struct("earlier", "edits")))
    matches = distances.groupBy("place").agg(earliest_match.alias("match"))
    return matches.filter(col("match").isNotNull()).select("place", "match.*")


def word_edit_distance(left: list[bytes], right: list[bytes], max_distance: int) -> int:
    """Return the Levenshtein distance between two word lists, capped at ``max_distance + 1``."""
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    if not left or not right or max_distance == 0:
        return min(max(len(left), len(right)), max_distance + 1)
    subproblems = ((left[1:], right[1:]), (left[1:], right), (left, right[1:]))
    return 1 + min(word_edit_distance(a, b, max_distance - 1) for a, b in subproblems)
