"""An exact edit-distance join that compares only strings sharing a selective blocking key.

Two strings within ``n`` edits become equal after deleting at most ``n`` characters from each, as
do any two segments taken from them at the same offsets. Short strings are keyed by their deletion
variants. Long strings are keyed by the variants of the segment with the fewest matches on the other
side, so that a common prefix or suffix does not make every pair a candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    md5,
    min_by,
    overlay,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from dealtally.operators.skew import repartition_by_key

# The number of deletion variants grows quadratically with length, so longer strings are segmented.
_SHORT_TEXT_LENGTH = 64
# Segments overlap by half, so any short distinguishing substring is fully contained in one.
_SEGMENT_LENGTH = 24
# Probes that share a segment key are salted across this many tasks.
_NUM_SALTS = 8


def find_similar_pairs(
    probes: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Join rows whose ``probe`` and ``target`` strings are within ``max_distance`` edits.

    The result has the columns of both sides plus ``distance``, and may contain duplicate pairs.
    """
    distance = levenshtein("probe", "target", max_distance)
    candidates = find_candidate_pairs(probes, targets, max_distance)
    return candidates.withColumn("distance", distance).where(col("distance") >= 0)


def find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return a superset of the row pairs that are within ``max_distance`` edits."""
    probe_length = length("probe")
    target_length = length("target")
    short_probes = _generate_deletion_keys(
        probes.where(probe_length <= _SHORT_TEXT_LENGTH + max_distance),
        "probe",
        max_distance,
    )
    short_targets = _generate_deletion_keys(
        targets.where(target_length <= _SHORT_TEXT_LENGTH), "target", max_distance
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it might broadcast.
    short_pairs = short_probes.join(short_targets.hint("merge"), "_key").drop("_key")
    long_probes = probes.where(probe_length > _SHORT_TEXT_LENGTH - max_distance)
    long_pairs = _join_on_rarest_segment(
        long_probes, targets.where(target_length > _SHORT_TEXT_LENGTH), max_distance
    )
    return short_pairs.unionByName(long_pairs)


def _join_on_rarest_segment(
    probes: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    # Identify rows by a short digest to avoid shuffling the full text with every key.
    probes = probes.withColumn("_probe", unhex(md5("probe")))
    targets = targets.withColumn("_target", unhex(md5("target")))
    probe_keys = _generate_segment_keys(probes, "probe", max_distance).drop("_start")
    key_counts = probe_keys.groupBy("_key").count()
    rarest_keys = (
        _generate_segment_keys(targets, "target", max_distance)
        .join(key_counts.hint("merge"), "_key", "left")
        .groupBy("_target", "_start")
        .agg(
            zeroifnull(F.sum("count")).alias("meetings"),
            collect_set(when(col("count") > 0, col("_key"))).alias("keys"),
        )
        .groupBy("_target")
        .agg(min_by("keys", struct("meetings", "_start")).alias("keys"))
        .select("_target", explode("keys").alias("_key"))
        .withColumn("_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
    )
    salted_probes = probe_keys.withColumn(
        "_salt", pmod(F.hash("_probe"), lit(_NUM_SALTS))
    )
    pairs = salted_probes.join(rarest_keys.hint("merge"), ["_key", "_salt"]).select(
        "_probe", "_target"
    )
    candidates = pairs.distinct().join(probes, "_probe").join(targets, "_target")
    return candidates.drop("_probe", "_target")


def _generate_segment_keys(
    df: DataFrame, text_col: str, max_distance: int
) -> DataFrame:
    """Generate the deletion keys of each segment, hashed with the segment's ``_start`` offset.

    A probe may be shorter than its target, so its start offsets extend ``max_distance`` further.
    """
    last_start = (
        length(text_col)
        - _SEGMENT_LENGTH // 2
        + (max_distance if text_col == "probe" else 0)
    )
    starts = sequence(lit(1), last_start, lit(_SEGMENT_LENGTH // 2))
    segments = df.select(
        f"_{text_col}", text_col, explode(starts).alias("_start")
    ).select(
        f"_{text_col}",
        "_start",
        col(text_col).substr(col("_start"), lit(_SEGMENT_LENGTH)).alias("_piece"),
    )
    deletion_keys = _generate_deletion_keys(segments, "_piece", max_distance)
    return deletion_keys.select(
        f"_{text_col}", "_start", xxhash64("_start", "_key").alias("_key")
    )


def _generate_deletion_keys(
    df: DataFrame, text_col: str, max_distance: int
) -> DataFrame:
    """Generate a hash key for each variant of a string with up to ``max_distance`` deletions."""
    variant, position = col("_rest"), col("_at")
    next_variant = when(position == 0, variant).otherwise(
        overlay(variant, lit(""), position, 1)
    )
    variants = repartition_by_key(df, text_col).withColumns(
        {"_rest": col(text_col), "_at": length(text_col) + 1}
    )
    for _ in range(max_distance):
        # Deleting from right to left visits each set of positions once; position 0 is a no-op.
        next_positions = sequence(lit(0), greatest(position - 1, lit(0)))
        variants = variants.withColumn("_at", explode(next_positions)).withColumn(
            "_rest", next_variant
        )
    return variants.select(*df.columns, xxhash64(variant).alias("_key"))
