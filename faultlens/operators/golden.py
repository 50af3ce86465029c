"""The golden fault list: ranked catalogued profiles with recipes and samples.

Plan shape: one partial + final aggregation of the failures on the three
profile keys, a join with the small fault catalog (which also drops
uncatalogued and null types), a ranking window over the aggregated profiles,
and a broadcast join with the sample pool, which holds at most ``limit`` rows.
No row of the failure table ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .profiles import PROFILE_KEYS, aggregate_profiles, profile_order
from .samples import error_sample_pool

SOURCE_DATASET = "kaggle+logchunks"

GOLDEN_COLUMNS = (
    "fault_id",
    "fault_category",
    "pipeline_stage",
    "severity",
    "occurrence_count",
    "target_files",
    "mutation_prompt",
    "original_error_sample",
    "source_dataset",
)


def profile_counts(failures: DataFrame) -> DataFrame:
    """Rows per (type, stage, severity): the only measure the golden list uses."""
    return failures.groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("occurrence_count"))


def attach_recipes(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join with the catalog on the exact failure type.

    The catalog is a dimension of one row per fault type (checked unique).
    Spark broadcasts it if its size allows.
    Null and uncatalogued types find no partner and drop out here, before any
    numbering.
    """
    recipes = catalog.select("failure_type", "target_files", "mutation_prompt", "pipeline_stage_override")
    return profiles.join(recipes, "failure_type", "inner")


def number_faults(profiles: DataFrame) -> DataFrame:
    """Number catalogued profiles 1..N in profile order (``fault_no``).

    The window is unpartitioned on purpose: its input is the set of distinct
    profile keys, bounded by types x stages x severities.
    """
    return profiles.withColumn("fault_no", F.row_number().over(Window.orderBy(*profile_order())).cast("long"))


def format_fault_ids(n: str = "fault_no") -> F.Column:
    """'FAULT_' plus the number padded to at least four digits (never cut)."""
    return F.format_string("FAULT_%04d", F.col(n))


def assign_samples(numbered: DataFrame, pool: DataFrame) -> DataFrame:
    """Fault n takes pool slot (n - 1) mod P; an empty pool gives ''.

    P is a scalar subquery over the pool, so nothing is collected.  The pool
    holds at most ``limit`` rows, which bounds the broadcast of its samples.
    """
    size = pool.agg(F.count(F.lit(1))).scalar()
    with_slot = numbered.withColumn("pool_size", size).withColumn(
        "slot", F.try_mod(F.col("fault_no") - 1, F.col("pool_size"))
    )
    samples = pool.select(F.col("slot").alias("pool_slot"), F.col("sample"))
    joined = with_slot.join(F.broadcast(samples), with_slot["slot"] == samples["pool_slot"], "left")
    return joined.withColumn("original_error_sample", F.coalesce(F.col("sample"), F.lit("")))


def shape_golden(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The nine golden columns in their fixed order and types, then ``extra`` columns."""
    return df.select(
        format_fault_ids().alias("fault_id"),
        F.col("failure_type").alias("fault_category"),
        F.col("failure_stage").alias("pipeline_stage"),
        F.col("severity"),
        F.col("occurrence_count").cast("long").alias("occurrence_count"),
        F.col("target_files"),
        F.col("mutation_prompt"),
        F.col("original_error_sample"),
        F.lit(SOURCE_DATASET).alias("source_dataset"),
        *extra,
    )


def golden_from_profiles(counts: DataFrame, pool: DataFrame, catalog: DataFrame, keep_number: bool = False) -> DataFrame:
    """Golden rows from per-profile counts, a sample pool and the catalog."""
    numbered = number_faults(attach_recipes(counts, catalog))
    with_samples = assign_samples(numbered, pool)
    if keep_number:
        return shape_golden(with_samples, ("fault_no", "pipeline_stage_override"))
    return shape_golden(with_samples)


def golden_dataset(
    failures: DataFrame,
    chunks: DataFrame,
    catalog: DataFrame,
    limit: int = 200,
    max_chars: int = 300,
) -> DataFrame:
    """The whole ETL as one lazy plan."""
    return golden_from_profiles(profile_counts(failures), error_sample_pool(chunks, limit, max_chars), catalog)


def golden_with_numbers(failures: DataFrame, chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Golden rows plus the fault number and the recipe's stage override."""
    return golden_from_profiles(profile_counts(failures), error_sample_pool(chunks), catalog, keep_number=True)


def golden_fault_count(failures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Faults the golden list holds and the failure rows behind them.

    Equivalent to counting the golden rows, without building samples: a
    left-semi join keeps catalogued rows, one aggregation counts the
    distinct profile keys and the rows.
    """
    kept = failures.select(*PROFILE_KEYS).join(catalog.select("failure_type"), "failure_type", "left_semi")
    per_profile = profile_counts(kept)
    return per_profile.agg(
        F.count(F.lit(1)).cast("long").alias("fault_count"),
        F.coalesce(F.sum("occurrence_count"), F.lit(0)).cast("long").alias("total_occurrences"),
    )


def stage_override_mismatches(numbered_golden: DataFrame) -> DataFrame:
    """Golden faults whose observed stage differs from the recipe's stage."""
    g = numbered_golden
    return g.filter(~F.col("pipeline_stage").eqNullSafe(F.col("pipeline_stage_override"))).select(
        "fault_id", "fault_category", "pipeline_stage", "pipeline_stage_override", "occurrence_count"
    )


def golden_category_summary(numbered_golden: DataFrame) -> DataFrame:
    """Per fault category: faults, occurrences, stages and the best fault id."""
    return numbered_golden.groupBy("fault_category").agg(
        F.count(F.lit(1)).cast("long").alias("fault_count"),
        F.sum("occurrence_count").cast("long").alias("total_occurrences"),
        F.sort_array(F.collect_set("pipeline_stage")).alias("stages"),
        F.min_by("fault_id", "fault_no").alias("first_fault_id"),
    )


def catalog_coverage(failures: DataFrame, numbered_golden: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per recipe: backing failure rows, golden profiles and the best fault id."""
    rows = failures.groupBy("failure_type").agg(F.count(F.lit(1)).alias("row_count"))
    faults = numbered_golden.groupBy(F.col("fault_category").alias("failure_type")).agg(
        F.count(F.lit(1)).alias("profile_count"),
        F.min_by("fault_id", "fault_no").alias("best_fault_id"),
    )
    keys = catalog.select("failure_type")
    return (
        keys.join(rows, "failure_type", "left")
        .join(faults, "failure_type", "left")
        .select(
            "failure_type",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.coalesce("profile_count", F.lit(0)).cast("long").alias("profile_count"),
            "best_fault_id",
        )
    )


def golden_dataset_changes(failures: DataFrame, chunks: DataFrame, catalog: DataFrame, cutoff: str) -> DataFrame:
    """Each fault of the golden list next to the same fault in the list as it was at ``cutoff``.

    ``cutoff`` is a time stamp with its zone; the old list holds the failures that had arrived
    before it.  Both lists come from one aggregation of the failures.
    """
    early = F.when(F.col("ingested_at") < F.lit(cutoff).cast("timestamp"), F.lit(1))
    counts = failures.groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("occurrence_count"), F.count(early).alias("early_count"))
    pool = error_sample_pool(chunks)
    new = golden_from_profiles(counts.drop("early_count"), pool, catalog)
    before = counts.where("early_count > 0").select(*PROFILE_KEYS, F.col("early_count").alias("occurrence_count"))
    old = golden_from_profiles(before, pool, catalog).select(
        F.col("fault_category").alias("old_category"),
        F.col("pipeline_stage").alias("old_stage"),
        F.col("severity").alias("old_severity"),
        F.col("fault_id").alias("old_fault_id"),
        F.col("occurrence_count").alias("old_occurrence_count"),
        F.col("original_error_sample").alias("old_sample"),
    )
    same = (
        F.col("fault_category").eqNullSafe(F.col("old_category"))
        & F.col("pipeline_stage").eqNullSafe(F.col("old_stage"))
        & F.col("severity").eqNullSafe(F.col("old_severity"))
    )
    change = F.when(F.col("old_fault_id").isNull(), "added").when(F.col("fault_id") != F.col("old_fault_id"), "renumbered")
    return new.join(old, same, "left").select(
        "fault_id",
        "fault_category",
        "pipeline_stage",
        "severity",
        "occurrence_count",
        "old_fault_id",
        "old_occurrence_count",
        change.otherwise("kept").alias("change"),
        F.coalesce(F.col("original_error_sample") != F.col("old_sample"), F.lit(False)).alias("sample_changed"),
    )
