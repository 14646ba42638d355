"""Detect license notices with MinHash LSH over sliding windows, using only built-in Spark expressions.

Shingles are word trigrams, ignoring case and punctuation. Templates are split into short *passages*,
and documents into windows that overlap enough for any passage to fit within one. Both are hashed into
MinHash bands. A window that collides with a passage in any band is a candidate for that template, and
candidates are verified by an exact string comparison of their shingles with the template's.

A window that shares at least one shingle with a passage has a Jaccard similarity of at least
``MIN_SIMILARITY`` to it. The number of bands is derived from this bound and the target false negative rate.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from forgepulse.llm.license_notices import NOTICES
from forgepulse.session import cut_lineage, create_small_df

SHINGLE_WORDS = 3
PASSAGE_SHINGLES = 3
WINDOW_SHINGLES = 8
WINDOW_STRIDE = WINDOW_SHINGLES - PASSAGE_SHINGLES + 1
MIN_SIMILARITY = 1 / (WINDOW_SHINGLES + PASSAGE_SHINGLES - 1)

# Approximate maximum number of 16-byte rows per broadcast shard of the template index.
INDEX_ROWS_PER_SCAN = 2_000_000


def load_license_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    rows = [
        {"license": license_id, "text": text}
        for license_id, texts in NOTICES.items()
        for text in texts
    ]
    return create_small_df(spark, rows, "license string, text string")


def compute_num_bands(miss_rate: float, rows_per_band: int) -> int:
    """Return the number of LSH bands needed for a recall of 1 - ``miss_rate`` at ``MIN_SIMILARITY``."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(MIN_SIMILARITY**rows_per_band)))


def _explode_windows(df: DataFrame, num_shingles: int, stride: int) -> DataFrame:
    """Explode each text into one row per ``window`` of words, with its starting word offset in ``place``."""
    words = array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), "")
    max_offset = greatest(size("words") - SHINGLE_WORDS, lit(0))
    return (
        df.withColumn("words", explode(array(words)))
        .withColumn("place", explode(sequence(lit(0), max_offset, lit(stride))))
        .withColumn(
            "window",
            F.slice("words", col("place") + 1, num_shingles + SHINGLE_WORDS - 1),
        )
        .drop("text", "words")
    )


def _shingle_words(offset: int) -> list[Column]:
    """Return the words of the shingle at ``offset``, clamped to the last shingle of a truncated window."""
    start = least(lit(offset), size("window") - SHINGLE_WORDS)
    return [get("window", start + i) for i in range(SHINGLE_WORDS)]


def _explode_band_keys(
    windows: DataFrame, num_shingles: int, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Explode each window into one row per band, with a join ``key`` hashed from the band's MinHash values."""
    hash_cols = [f"shingle{offset}" for offset in range(num_shingles)]
    hashes = [
        xxhash64(*_shingle_words(offset)).alias(name)
        for offset, name in enumerate(hash_cols)
    ]
    seeds = [col("band") * rows_per_band + row for row in range(rows_per_band)]
    minhashes = [
        least(*(xxhash64(seed.bitwiseXOR(col(name))) for name in hash_cols))
        for seed in seeds
    ]
    # Pass the shingle hashes through a generator so that Spark computes them once rather than once per band.
    return (
        windows.select("*", inline(array(struct(*hashes))))
        .withColumn("band", explode(sequence(lit(1).cast("long"), lit(num_bands))))
        .select(*windows.columns, xxhash64(*minhashes).alias("key"))
    )


def _explode_shingles(windows: DataFrame, num_shingles: int) -> DataFrame:
    """Explode each window into one row per ``shingle`` string, with its word offset in ``place``."""
    is_complete = col("step") + SHINGLE_WORDS <= size("window")
    shingle = array_join(F.slice("window", col("step") + 1, SHINGLE_WORDS), " ")
    return (
        windows.withColumn("step", explode(sequence(lit(0), lit(num_shingles - 1))))
        .filter(is_complete)
        .withColumns({"shingle": shingle, "place": col("place") + col("step")})
        .drop("window", "step")
    )


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    miss_rate: float = 0.001,
    rows_per_band: int = 1,
    index_rows_per_scan: int = INDEX_ROWS_PER_SCAN,
) -> DataFrame:
    """Return one row per document and matching template (``license``, ``text``).

    The output columns are ``doc_id``, ``license``, ``containment`` (the fraction of the template's shingles
    found in the text), and ``first_word`` and ``last_word`` (zero-based offsets of the matched shingles).
    ``rows_per_band=1`` needs the fewest hashes; higher values make each band more selective.

    Texts and templates that are null or shorter than three words never match. Long texts are scanned in
    full, and only candidate windows are shuffled. Rows with the same ID, including null, are treated as one
    document, and templates are deduplicated. If either input is empty, so is the result. Other columns are
    ignored.
    """
    num_bands = compute_num_bands(miss_rate, rows_per_band)
    keyed_templates = templates.select(
        xxhash64("license", "text").alias("template"), "license", "text"
    ).distinct()
    passages = cut_lineage(
        _explode_windows(keyed_templates, PASSAGE_SHINGLES, PASSAGE_SHINGLES).filter(
            size("window") >= SHINGLE_WORDS
        )
    )
    index = (
        _explode_band_keys(passages, PASSAGE_SHINGLES, num_bands, rows_per_band)
        .select("key", "template")
        .distinct()
    )
    num_shards = max(math.ceil(passages.count() * num_bands / index_rows_per_scan), 1)

    windows = _explode_windows(
        docs.select("doc_id", "text"), WINDOW_SHINGLES, WINDOW_STRIDE
    )
    probes = _explode_band_keys(windows, WINDOW_SHINGLES, num_bands, rows_per_band)
    shard_id = pmod(xxhash64("key", "template"), num_shards)
    collisions = (
        probes.join(broadcast(index.filter(shard_id == shard)), "key")
        for shard in range(num_shards)
    )
    candidates = reduce(DataFrame.union, collisions).drop("key").distinct()

    ref_shingles = (
        _explode_shingles(passages, PASSAGE_SHINGLES).drop("place").distinct()
    )
    ref_shingles = ref_shingles.join(
        ref_shingles.groupBy("template").agg(count("*").alias("shingles")), "template"
    )
    return (
        _explode_shingles(candidates, WINDOW_SHINGLES)
        .join(ref_shingles, ["template", "shingle"])
        .groupBy("doc_id", "template", "license")
        .agg(
            (count_distinct("shingle") / F.max("shingles")).alias("containment"),
            F.min("place").alias("first_word"),
            (F.max("place") + SHINGLE_WORDS - 1).alias("last_word"),
        )
        .filter(col("containment") >= min_containment)
        .drop("template")
    )


def label_licenses(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and maximum ``containment`` (0 if unmatched) per row of ``docs``.

    Related licenses share most of their wording, so a match is dropped if its span is covered by a match
    with higher containment.
    """
    is_superseded = """exists(matches, other -> other.containment > own.containment
        AND other.first_word <= own.first_word AND other.last_word >= own.last_word)"""
    matches_by_doc = (
        matches.groupBy(col("doc_id").alias("found_id"))
        .agg(
            collect_list(
                struct("license", "containment", "first_word", "last_word")
            ).alias("matches")
        )
        .selectExpr(
            "found_id", f"filter(matches, own -> NOT {is_superseded}) AS matches"
        )
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, expr("doc_id <=> found_id"), "left")
        .selectExpr(
            "doc_id",
            "coalesce(array_sort(array_distinct(matches.license)), array()) AS licenses",
            "coalesce(array_max(matches.containment), 0) AS containment",
        )
    )
