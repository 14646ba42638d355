"""Jaccard self-join on word shingles using Chosen Path (CPSJoin; Christiani, Pagh and Sivertsen, 2018).

1. Documents with identical shingles are deduplicated into one *set*, so exact duplicates add no work.
2. Each set gets a MinHash signature. A *run* starts with all sets in one bucket and splits it
   recursively: a bucket samples one or two signature positions, and sets with the same value at a
   position form a child bucket. Singleton buckets are dropped, and a small bucket becomes a *leaf*.
   All runs needed for the target recall are processed together, with one Spark job per level.
3. Sketches within a leaf are compared by brute force. A cluster of near duplicates never splits, so it
   fills large buckets at the maximum depth of every run. These buckets are merged into one leaf, which
   is partitioned into tiles of bounded size.
4. Candidate pairs are verified on the full shingle sets, each only in the first leaf that contains both
   sets. A tile returns link counts and a spanning forest rather than the pairs themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    signum,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from forgepulse.llm.joins import (
    build_bloom_filter,
    might_contain,
    explode_salts,
    add_salt,
    salted_join,
    collect_salts,
)
from forgepulse.llm.shingles import (
    PLACE_BYTES,
    SIGNATURE_PLACES,
    screen_tiles,
    shingle_sets,
    compute_shingles,
    signatures,
    verify_tiles,
)
from forgepulse.llm.text import with_text_columns
from forgepulse.operators.graph import connected_components
from forgepulse.session import cut_lineage, release_checkpoints, temporary_steps

# Large leaves are partitioned into blocks of about this many sets or shingles. A tile is a pair of blocks.
BLOCK_SETS, BLOCK_SHINGLES = 400, 400_000


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and search parameters for the Jaccard join.

    A pair exactly at ``threshold`` is found with probability at least ``recall``, even if it must
    share a bucket for all ``max_depth`` levels. More similar pairs have higher recall. Increase the depth
    when millions of dissimilar texts share a long passage: leaves shrink, at the cost of more runs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    leaf_sets: int = 250
    max_depth: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        if min(self.shingle_words, self.leaf_sets, self.max_depth) < 1:
            raise ValueError("Shingles, leaves and the depth must be 1 or more.")
        if self.min_agreement == 0:
            raise ValueError(
                "The threshold is too low for signatures to reach this recall."
            )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature positions for a pair at the threshold."""
        n, p = SIGNATURE_PLACES, self.threshold
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return np.array(pmf)

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching sketch positions. Uses a tenth of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), (1 - self.recall) / 10, "right"
            )
        )

    def recall_after(self, n_runs: int) -> float:
        """Return a lower bound on the probability of finding a given linked pair in ``n_runs`` runs."""
        agreement = np.arange(SIGNATURE_PLACES + 1) / SIGNATURE_PLACES
        p_extra_child, n_children = math.modf(1 / self.threshold)
        p_survival = np.ones_like(agreement)
        for _ in range(self.max_depth):
            p_child_survival = agreement * p_survival
            p_survival = 1 - (1 - p_child_survival) ** n_children * (
                1 - p_extra_child * p_child_survival
            )
        p_found = self._agreement_odds() * (1 - (1 - p_survival) ** n_runs)
        return float(p_found[self.min_agreement :].sum())

    @property
    def runs(self) -> int:
        """The minimum number of runs needed to reach the target recall."""
        return next(
            n_runs for n_runs in count(1) if self.recall_after(n_runs) >= self.recall
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS id", "string(text) AS text").filter(
        "id IS NOT NULL"
    )


def _deduplicate_by_id(sets: DataFrame) -> DataFrame:
    """Keep the largest shingle set for each ``id``, with its input row count as ``n_rows``."""
    largest = F.max(struct(*sets.drop("id").columns)).alias("largest")
    per_id = sets.groupBy("id").agg(F.count("*").alias("n_rows"), largest)
    return per_id.select("id", "n_rows", "largest.*")


def _block_count() -> Column:
    """Return an aggregate expression for the number of blocks a leaf needs."""
    return (
        ceil(greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES))
        .cast("int")
        .alias("blocks")
    )


def _split_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Split each set's ``open`` buckets by one level and append any new leaf buckets to its ``leaves``."""
    # A bucket samples 1 / threshold positions on average, so a linked pair is expected to share one child.
    uniform = pmod(xxhash64("parent"), 1 << 20) / (1 << 20)
    sample_ids = sequence(lit(1), floor(uniform + 1 / settings.threshold).cast("int"))
    position = pmod(xxhash64("parent", "pick"), SIGNATURE_PLACES).cast("int")
    hash_bytes = [
        substring("signature", position + (byte * SIGNATURE_PLACES + 1), 1)
        for byte in range(PLACE_BYTES)
    ]
    child_key = shiftrightunsigned(xxhash64("parent", "pick", *hash_bytes), 1)
    exploded = sets.withColumn("parent", explode("open")).withColumn(
        "pick", explode(sample_ids)
    )
    members = add_salt(exploded.select("id", "size", child_key.alias("bucket")), "id")

    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("sets"), _block_count(), collect_salts())
        .filter("sets > 1")
    )
    is_leaf = col("sets") <= settings.leaf_sets
    assignments = (
        members.join(explode_salts(buckets), ["bucket", "salt"])
        .groupBy("id")
        .agg(
            collect_list(when(is_leaf, struct("bucket", "blocks"))).alias("new_leaves"),
            collect_list(when(~is_leaf, col("bucket"))).alias("open"),
        )
    )
    # After the first level, two bytes per position distinguish shingles well enough. Leaves need only one.
    bytes_needed = when(size("open") > 0, 2).otherwise(1)
    return (
        sets.drop("open")
        .join(assignments, "id", "left")
        .withColumn("leaves", concat("leaves", coalesce("new_leaves", array())))
        .withColumn("open", coalesce("open", array()))
        .withColumn(
            "signature", substring("signature", 1, bytes_needed * SIGNATURE_PLACES)
        )
        .filter("size(leaves) + size(open) > 0")
        .drop("new_leaves")
    )


def _merge_open_buckets(sets: DataFrame) -> DataFrame:
    """Convert buckets that are still ``open`` at the maximum depth into leaves.

    Overlapping buckets are grouped by the smallest bucket key of any of their members. A group is merged
    into one leaf if that reduces comparisons. Merged leaves have negative keys, so they sort first.
    """
    members = sets.select(
        "id", "size", array_min("open").alias("least"), explode("open").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("least").alias("crowd"), F.count("*").alias("sets"), _block_count()
    )
    group_members = (
        salted_join(members, buckets, "bucket", "id")
        .groupBy("id", "size", "crowd")
        .agg(
            collect_list(struct("bucket", "blocks")).alias("apart"),
            F.sum("sets").alias("comparisons"),
        )
    )
    groups = group_members.groupBy("crowd").agg(
        _block_count(), (F.count("*") <= avg("comparisons")).alias("saves_work")
    )
    merged = array(struct(bitwise_not("crowd").alias("bucket"), "blocks"))
    assignments = (
        salted_join(group_members, groups, "crowd", "id")
        .groupBy("id")
        .agg(
            flatten(
                collect_list(when(col("saves_work"), merged).otherwise(col("apart")))
            ).alias("last")
        )
    )
    return (
        sets.join(assignments, "id")
        .withColumn("leaves", concat("leaves", "last"))
        .drop("last")
    )


def _build_bucket_levels(sets: DataFrame, settings: JoinSettings) -> list[DataFrame]:
    """Return one checkpoint per level. A set's ``leaves`` are complete at the level where ``open`` is empty."""
    sets = sets.withColumn(
        "leaves", array().cast("array<struct<bucket: long, blocks: int>>")
    )
    levels, is_open = [], size("open") > 0
    for _ in range(settings.max_depth):
        metrics = Observation()
        levels.append(
            cut_lineage(
                _split_buckets(sets, settings).observe(
                    metrics, count_if(is_open).alias("sets")
                )
            )
        )
        if not metrics.get["sets"]:
            return levels
        sets = levels[-1].filter(is_open)
    return [
        *levels,
        cut_lineage(
            _merge_open_buckets(sets).withColumn("open", array().cast("array<long>"))
        ),
    ]


def _assign_tiles(sets: DataFrame) -> DataFrame:
    """Replicate each set to the tiles that pair its block with every block of the same leaf."""
    own_block = pmod(F.hash("id", "bucket"), col("blocks"))
    other_block = col("other")
    return (
        sets.select("*", inline("leaves"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            xxhash64(
                "bucket",
                least(own_block, other_block),
                greatest(own_block, other_block),
            ).alias("tile"),
            "id",
            "copies",
            substring("signature", 1, SIGNATURE_PLACES).alias("sketch"),
            signum(own_block - other_block).cast("byte").alias("side"),
            expr("filter(leaves.bucket, leaf -> leaf < bucket)").alias(
                "earlier_leaves"
            ),
        )
    )


def _cluster_linked_sets(
    docs: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each linked set's cluster (``class_id``) and number of directly linked documents (``partners``)."""
    levels = _build_bucket_levels(sets, settings)
    leaf_members = reduce(DataFrame.unionByName, levels).filter("size(open) = 0")
    candidates = cut_lineage(
        screen_tiles(_assign_tiles(leaf_members), settings.min_agreement)
    )
    release_checkpoints(*levels)

    id_filter = build_bloom_filter(candidates.select("id"))
    full_sets = _deduplicate_by_id(
        compute_shingles(_select_texts(docs), id_filter, settings.shingle_words)
    ).select("id", "shingles")
    links = cut_lineage(
        verify_tiles(candidates.join(full_sets, "id"), settings.threshold)
    )
    release_checkpoints(candidates)

    components = connected_components(links.selectExpr("id AS a", "leader AS b"))
    cluster_ids = components.groupBy("leader").agg(F.min("node").alias("class_id"))
    clusters = salted_join(components, cluster_ids, "leader", "node").selectExpr(
        "node AS id", "class_id"
    )
    return clusters.join(
        links.groupBy("id").agg(F.sum("partners").alias("partners")), "id"
    )


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Cluster near duplicates and return ``class_id``, ``n_links`` and ``n_rows`` for each ``doc_id``.

    Two documents are linked if the Jaccard similarity of their word shingles, ignoring case and
    spacing, is at least the threshold. ``n_links`` counts a document's links, including those to exact
    duplicates. ``class_id`` is the smallest id in its connected component.

    A text shorter than the shingle width yields one shingle. Null or blank texts have no shingles or
    links, and long texts are not truncated. Rows with the same id are treated as one document using the
    largest shingle set, and ``n_rows`` counts them. Rows with a null id are dropped, empty input gives
    empty output, and other columns are ignored. ``docs`` is scanned twice.
    """
    signature_func = partial(signatures, settings.shingle_words)
    doc_signatures = cut_lineage(
        with_text_columns(
            _select_texts(docs),
            "size long, digest binary, signature binary",
            signature_func,
        ).drop("text")
    )
    digests = _deduplicate_by_id(doc_signatures.drop("signature"))
    roots = sequence(lit(1).cast("long"), lit(settings.runs)).alias("open")
    distinct_sets = cut_lineage(
        digests.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), roots)
    )
    sets = distinct_sets.drop("digest").join(
        _deduplicate_by_id(doc_signatures).select("id", "size", "signature"), "id"
    )
    duplicate_sets = (
        distinct_sets.join(_cluster_linked_sets(docs, sets, settings), "id", "left")
        .selectExpr(
            "digest",
            "coalesce(class_id, id) AS class_id",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    return salted_join(digests, duplicate_sets, "digest", "id", "left").selectExpr(
        "id AS doc_id",
        "coalesce(class_id, id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` cluster, preserving all columns.

    Among rows with the same id, one with the shingle set used for comparison is kept. Rows with a null
    id are kept. Documents without duplicates bypass the join, so their texts are not shuffled.
    """
    with temporary_steps():
        duplicates = cut_lineage(
            jaccard_join(docs, settings).filter("doc_id != class_id OR n_rows > 1"),
            keep=True,
        )
    maybe_duplicate = might_contain("doc_id", duplicates.select("doc_id"))
    variants = (
        docs.filter(maybe_duplicate)
        .join(
            duplicates.filter("doc_id != class_id").select("doc_id"),
            "doc_id",
            "left_anti",
        )
        .groupBy("doc_id", "text")
        .agg(first(struct("*")).alias("row"))
    )
    shingled = with_text_columns(
        variants,
        "size long, digest binary",
        partial(shingle_sets, settings.shingle_words),
    )
    deduplicated = shingled.groupBy("doc_id").agg(
        max_by("row", struct("size", "digest", "text")).alias("row")
    )
    return docs.filter(~maybe_duplicate).unionByName(deduplicated.select("row.*"))
