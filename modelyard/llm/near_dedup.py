"""Near-duplicate document detection using MinHash LSH buckets and star-shaped candidate graphs.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each band bucket becomes a star from its smallest id to the other members, so the number of candidate
   edges is at most documents times bands, regardless of bucket size.
3. Each document is verified against its smallest centre using the full shingle sets. This connects almost
   every group while shuffling each set only once.
4. Two members of a star can match even if neither matches the centre. If a star still spans several groups,
   members outside its largest group become centres in turn, so no edge within a bucket is missed.
5. If those centres exceed one block, ``prefix_filter`` first pairs each document with its most likely match,
   then prunes the documents that provably have no further edges.

Verification runs in tiles of bounded size, which emit only the edges that merge two groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from modelyard.functions.arrays import indices
from modelyard.functions.batches import (
    expand_ranges,
    flatten_values,
    from_matrix,
    list_lengths,
)
from modelyard.llm.components import connected_components
from modelyard.llm.minhash import Banding
from modelyard.llm.prefix_filter import find_best_partners, prefix_postings
from modelyard.llm.settings import small_arrow_batches
from modelyard.llm.tables import select_texts
from modelyard.llm.words import (
    RaggedArray,
    to_sorted_sets,
    shingles,
    iter_bounded_batches,
    word_hashes,
)
from modelyard.operators.ordering import top_n_per_key
from modelyard.operators.sieve import bloom_filter_join
from modelyard.operators.skew import (
    broadcast_if_small,
    lookup_join,
    ensure_min_partitions,
)
from modelyard.sources.folders import materialise, scratch_table

# Fixed per-document overhead, measured in shingles. This also bounds the number of rows in a tile.
ROW_WEIGHT = 100
# Minimum target for members per tile. Tiles hold about as many members as centres, so large stars span many tasks.
MIN_MEMBERS = 32


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their ``shingle_words``-word shingles reach ``min_percent`` Jaccard similarity.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no bucket; it falls steeply
    for more similar pairs. ``block_shingles`` bounds task memory, since a tile holds two blocks.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-5
    block_shingles: int = 500_000

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingles of each ASCII-lowercased text as sorted 64-bit fingerprints."""
        return to_sorted_sets(
            shingles(word_hashes(pc.ascii_lower(texts)), self.shingle_words)
        )


def near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``kept`` for each row.

    Texts are never truncated. A text shorter than one shingle uses all its words as a single shingle. Null
    or wordless texts match nothing. Rows with a null id also match nothing; they are kept and have a null
    component. A pair exactly at the threshold matches. Duplicate rows get the same result, and different
    texts that share an id may be connected through it. Other columns are ignored, and empty input gives an
    empty result.
    """
    texts = ensure_min_partitions(select_texts(docs))
    with small_arrow_batches(docs.sparkSession):
        sketches = _with_canonical_id(scratch_table(_compute_sketches(texts, settings)))
        roots = connected_components(
            _find_verified_edges(texts, sketches, settings)
        ).toDF("first_id", "root")

    component = coalesce("root", "first_id", "doc_id")
    return lookup_join(sketches, roots, ["first_id"], ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated, keeping the one that sorts first when cast to a string.
    """
    groups = near_duplicate_groups(docs, settings)
    duplicate_ids = materialise(groups.filter(~col("kept")).select("doc_id"))
    remaining = bloom_filter_join(docs, duplicate_ids, ["doc_id"], "left_anti")
    # Shuffling full rows is only necessary when there are duplicate ids.
    if not docs.groupBy("doc_id").count().filter(col("count") > 1).count():
        return remaining
    keyed_rows = remaining.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    deduplicated = top_n_per_key(
        keyed_rows, ["doc_id", "version"], [col("row").cast("string")], 1, "turn"
    )
    return deduplicated.select("row.*")


def _find_verified_edges(
    texts: DataFrame, sketches: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return enough verified edges between canonical documents to connect every group."""
    stars = materialise(
        _build_candidate_stars(sketches.filter(col("doc_id") == col("first_id")))
    )
    members = bloom_filter_join(
        texts, materialise(stars.select("doc_id").distinct()), ["doc_id"], "left_semi"
    )
    shingle_sets = scratch_table(_compute_shingle_sets(members.distinct(), settings))

    candidate_edges = stars.filter(col("centre") < col("doc_id"))
    partners = candidate_edges.groupBy("doc_id").agg(F.min("centre").alias("partner"))
    edges = materialise(
        _Tiles.of(_build_partner_stars(partners), shingle_sets, settings).confirm()
    )
    remaining_edges = _find_remaining_edges(
        materialise(_find_unresolved_stars(stars, edges)), edges, shingle_sets, settings
    )
    return edges.union(remaining_edges)


def _hash_shingle_sets(shingle_sets: RaggedArray) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, shingle_sets.each()), pa.binary())


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    banding = Banding.for_threshold(settings.min_percent / 100, settings.miss_rate)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            shingle_sets = settings.sets(batch["text"])
            columns = [
                batch["doc_id"],
                shingle_sets.counts,
                _hash_shingle_sets(shingle_sets),
                from_matrix(banding.buckets(shingle_sets)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "buckets"]
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            shingle_sets = settings.sets(batch["text"])
            columns = [
                batch["doc_id"],
                shingle_sets.counts,
                _hash_shingle_sets(shingle_sets),
                shingle_sets.to_lists(np.int64),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "shingles"]
            )

    return texts.mapInArrow(
        shingle_batches,
        "doc_id long, n_shingles long, digest binary, shingles array<long>",
    )


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Add ``first_id``, the smallest id with the same shingle set; null for rows with no id or no shingles."""
    is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    canonical_ids = materialise(
        _min_id_per_duplicate_key(sketches.filter(is_matchable), "digest", "first_id")
    )
    joined = lookup_join(sketches, canonical_ids, ["digest"], ["doc_id"], "left")
    return joined.withColumn(
        "first_id", when(is_matchable, coalesce("first_id", "doc_id"))
    )


def _min_id_per_duplicate_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    id_bounds = df.groupBy(key).agg(
        F.min("doc_id").alias(output_col), F.max("doc_id").alias("last")
    )
    return id_bounds.filter(col(output_col) < col("last")).drop("last")


def _build_candidate_stars(sketches: DataFrame) -> DataFrame:
    """Return the candidate edges (``centre``, ``doc_id``). Each centre is a member of its own star."""
    doc_buckets = sketches.select("doc_id", explode("buckets").alias("bucket"))
    centres = materialise(_min_id_per_duplicate_key(doc_buckets, "bucket", "centre"))
    return (
        lookup_join(doc_buckets, centres, ["bucket"], ["doc_id"])
        .select("centre", "doc_id")
        .distinct()
    )


def _build_partner_stars(partners: DataFrame) -> DataFrame:
    """Build a star centred on each ``partner``, containing the documents paired with it."""
    assignments = partners.select("doc_id", col("partner").alias("star"))
    members = assignments.union(
        assignments.select(col("star").alias("doc_id"), "star").distinct()
    )
    return members.withColumns(
        {"group": col("doc_id"), "is_centre": col("doc_id") == col("star")}
    )


def _find_remaining_edges(
    unresolved: DataFrame,
    edges: DataFrame,
    shingle_sets: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Find the remaining edges in unresolved stars. One block of centres needs at most two copies of a set."""
    tiles = _Tiles.of(
        unresolved,
        _prune_candidate_sets(shingle_sets, unresolved, settings.min_percent),
        settings,
    )
    single_block = tiles.where(col("down") == 1)
    multi_block = tiles.where(col("down") > 1)
    if not multi_block.grid.count():
        return single_block.confirm()
    stars = materialise(
        multi_block.seated().select(col("star").alias("centre"), "doc_id").distinct()
    )
    member_sets = shingle_sets.join(
        broadcast_if_small(stars.select("doc_id")), "doc_id", "left_semi"
    )
    postings = scratch_table(prefix_postings(member_sets, settings.min_percent))
    partners = materialise(find_best_partners(_with_group(postings, edges)))
    partner_edges = materialise(
        _Tiles.of(_build_partner_stars(partners), shingle_sets, settings).confirm()
    )

    roots = connected_components(edges.union(partner_edges))
    candidates = stars.join(
        find_best_partners(_with_group(postings, roots)), "doc_id", "left_semi"
    )
    remaining_tiles = _Tiles.of(
        _find_unresolved_stars(materialise(candidates), roots), shingle_sets, settings
    )
    return single_block.confirm().union(partner_edges).union(remaining_tiles.confirm())


def _with_group(df: DataFrame, edges: DataFrame) -> DataFrame:
    groups = materialise(
        edges.groupBy(col("node").alias("doc_id")).agg(F.min("parent").alias("group"))
    )
    joined = df.join(broadcast_if_small(groups), "doc_id", "left")
    return joined.withColumn("group", coalesce("group", "doc_id"))


def _find_unresolved_stars(stars: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the stars that span several groups, merged and keyed by their largest group."""
    members = _with_group(stars, edges)
    group_sizes = members.groupBy("centre", "group").count()
    largest_group = F.max(struct("count", "group"))["group"]
    star_stats = group_sizes.groupBy("centre").agg(
        largest_group.alias("star"), count("*").alias("groups")
    )
    unresolved = lookup_join(
        members,
        materialise(star_stats.filter(col("groups") > 1)),
        ["centre"],
        ["doc_id"],
    )
    outside_largest_group = col("group") != col("star")
    return unresolved.select(
        "doc_id", "star", "group", outside_largest_group.alias("is_centre")
    ).distinct()


def _prune_candidate_sets(
    shingle_sets: DataFrame, members: DataFrame, min_percent: int
) -> DataFrame:
    """Return the members' shingle sets, excluding those with too many unique shingles to match any other.

    This removes, in linear time, documents that collide in a bucket only because of a shared passage.
    """
    member_sets = shingle_sets.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    exploded = member_sets.select(
        xxhash64("digest").alias("set"), "n_shingles", explode("shingles").alias("key")
    )
    shingle_stats = exploded.groupBy("key").agg(
        count("*").alias("holders"),
        F.min("set").alias("set"),
        F.min("n_shingles").alias("size"),
    )
    unique_counts = (
        shingle_stats.filter(col("holders") == 1).groupBy("set", "size").count()
    )
    unmatchable = unique_counts.filter(
        100 * (col("size") - col("count")) < min_percent * col("size")
    ).select("set")
    unmatchable = broadcast_if_small(materialise(unmatchable))
    return member_sets.join(unmatchable, xxhash64("digest") == col("set"), "left_anti")


@dataclass(frozen=True)
class _Tiles:
    """Star members with their full shingle sets, and a ``grid`` of ``down`` by ``across`` tiles per ``star``.

    Centres and members are each hash-partitioned into blocks sized by weight. A tile pairs one block of each.
    """

    rows: DataFrame
    grid: DataFrame
    min_percent: int

    @classmethod
    def of(
        cls, members: DataFrame, shingle_sets: DataFrame, settings: SimilaritySettings
    ) -> "_Tiles":
        rows = shingle_sets.join(broadcast_if_small(materialise(members)), "doc_id")
        weight = least(
            (col("n_shingles") + ROW_WEIGHT) / settings.block_shingles, lit(1.0)
        )
        centre_blocks = ceil(F.sum(when(col("is_centre"), weight)))
        blocks_by_count = count("*") / greatest(
            count_if("is_centre") / centre_blocks, lit(MIN_MEMBERS)
        )
        member_blocks = ceil(greatest(F.sum(weight), blocks_by_count))
        grid = rows.groupBy("star").agg(
            centre_blocks.alias("down"), member_blocks.alias("across")
        )
        return cls(rows, materialise(grid.dropna()), settings.min_percent)

    def where(self, condition: Column) -> "_Tiles":
        """Keep only the stars whose grid satisfies ``condition``."""
        return replace(self, grid=self.grid.filter(condition))

    def seated(self) -> DataFrame:
        """Return the members of the stars in the grid, each with its assigned ``tiles``."""
        centre_blocks = col("down")
        member_blocks = col("across")
        set_hash = xxhash64("digest")
        member_tiles = transform(
            indices(centre_blocks),
            lambda row: row * member_blocks + pmod(set_hash, member_blocks),
        )
        centre_tiles = transform(
            indices(member_blocks),
            lambda column: pmod(set_hash, centre_blocks) * member_blocks + column,
        )
        tiles = when(
            col("is_centre"), array_union(member_tiles, centre_tiles)
        ).otherwise(member_tiles)
        return lookup_join(self.rows, self.grid, ["star"], ["digest"]).withColumn(
            "tiles", tiles
        )

    def confirm(self) -> DataFrame:
        """Return edges between groups by comparing each star's centres and members on their full sets."""
        min_percent = self.min_percent
        return (
            self.seated()
            .select("star", explode("tiles").alias("tile"), "group", "shingles")
            .groupBy("star", "tile")
            .applyInArrow(
                lambda tile: _find_tile_edges(tile, min_percent),
                "node long, parent long",
            )
        )


def _find_tile_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare each candidate with later candidates in other groups, and return the edges that merge groups."""
    tile = tile.sort_by("group")
    initial_groups = tile["group"].to_numpy()
    sizes = list_lengths(tile["shingles"])
    _, codes, frequencies = np.unique(
        flatten_values(tile["shingles"]), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[codes] > 1
    shared = RaggedArray(
        codes[is_shared],
        np.bincount(
            RaggedArray(codes, sizes).owners()[is_shared], minlength=len(sizes)
        ),
    )
    starts = shared.offsets()
    groups = initial_groups.copy()
    in_centre = np.zeros(len(frequencies), bool)

    def meets_threshold(
        overlap: np.ndarray, centre: int, members: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (sizes[centre] + sizes[members] - overlap)

    candidates = np.flatnonzero(100 * shared.counts >= min_percent * sizes)
    for i, centre in enumerate(candidates):
        members = candidates[i:][groups[candidates[i:]] != groups[centre]]
        if not len(members):
            break
        members = members[
            meets_threshold(
                np.minimum(shared.counts[members], shared.counts[centre]),
                centre,
                members,
            )
        ]
        centre_codes = shared.values[starts[centre] : starts[centre + 1]]
        lengths = shared.counts[members]
        in_centre[centre_codes] = True
        hits = in_centre[shared.values[expand_ranges(starts[members], lengths)]]
        in_centre[centre_codes] = False
        overlap = np.add.reduceat(hits, np.cumsum(lengths) - lengths, dtype=np.int64)
        matched_groups = np.append(
            groups[members[meets_threshold(overlap, centre, members)]], groups[centre]
        )
        groups[np.isin(groups, matched_groups)] = matched_groups.min()
    return pa.table(
        {
            "node": initial_groups[groups != initial_groups],
            "parent": groups[groups != initial_groups],
        }
    )
