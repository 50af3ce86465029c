"""Analytics over the CI failure history.

Most questions are asked of *distinct failures*: one row per ``failure_id``,
the first copy that arrived.  That step is one aggregation on
``failure_id`` (a near-unique key, so it spreads evenly).  The questions
after it group on low-cardinality keys, where the map-side partial
aggregation shrinks each task's rows to one per key before the shuffle, so a
repository or type holding a large share of all rows costs no more than
any other key.  Nothing here uses a window partitioned by a skewed key over
raw rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import simple_lower
from ..functions.time import MICROS_PER_HOUR, seconds_between, utc_day, utc_hour_start, utc_week_monday
from ..session import stored
from ..sources.tables import FAILURES_SCHEMA
from .percentiles import exact_percentiles

FAILURE_COLUMNS = tuple(f.name for f in FAILURES_SCHEMA.fields)
STAGES = ("build", "test", "deploy")
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def distinct_failures(failures: DataFrame, with_count: bool = True) -> DataFrame:
    """One row per failure_id: the copy with the earliest ``ingested_at``.

    Copies sharing id and ingested_at are identical.  The pick is an ordinary
    aggregate, so it combines map-side like a count.  With the count, whole
    copies are compared.  Without it, each column is picked on its own, so
    that columns which a later step doesn't read are never scanned.  A copy
    without the time counts as the last.
    """
    rest = [c for c in FAILURE_COLUMNS if c != "failure_id"]
    if not with_count:
        arrived = F.coalesce("ingested_at", F.lit("9999-12-31").cast("timestamp"))
        return failures.groupBy("failure_id").agg(*(F.min_by(c, arrived).alias(c) for c in rest))
    order = ["ingested_at"] + [c for c in rest if c != "ingested_at"]
    aggs = [F.min(F.struct(*order)).alias("first")]
    if with_count:
        aggs.append(count_rows().alias("delivery_count"))
    out = failures.groupBy("failure_id").agg(*aggs)
    cols = [F.col("failure_id")] + [F.col(f"first.{c}").alias(c) for c in rest]
    if with_count:
        cols.append(F.col("delivery_count").cast("long"))
    return out.select(*cols)


def catalog_flag(df: DataFrame, catalog: DataFrame, out_col: str = "catalogued") -> DataFrame:
    """Add a boolean: the row's failure_type is exactly a catalog key."""
    keys = catalog.select("failure_type").distinct().withColumn(out_col, F.lit(True))
    return df.join(keys, "failure_type", "left").withColumn(
        out_col, F.coalesce(F.col(out_col), F.lit(False))
    )


def failure_type_counts(failures: DataFrame, catalog: DataFrame) -> DataFrame:
    counts = failures.groupBy("failure_type").agg(
        count_rows().cast("long").alias("row_count"),
        F.count_distinct("failure_id").cast("long").alias("failure_count"),
    )
    return catalog_flag(counts, catalog).select("failure_type", "row_count", "failure_count", "catalogued")


def top_failing_repositories(failures: DataFrame, n: int = 20) -> DataFrame:
    """Top-n repositories by distinct failures; the ranking is a distributed top-k."""
    distinct = failures.select("failure_id", "repository", "run_id").dropDuplicates(["failure_id"])
    per_repo = distinct.groupBy("repository").agg(
        count_rows().alias("failure_count"),
        F.count_distinct("run_id").alias("run_count"),
    )
    total = distinct.agg(count_rows()).scalar()
    top = per_repo.orderBy(F.col("failure_count").desc(), F.col("repository").asc()).limit(n)
    w = Window.orderBy(F.col("failure_count").desc(), F.col("repository").asc())
    return top.select(
        "repository",
        F.col("failure_count").cast("long"),
        F.col("run_count").cast("long"),
        (F.col("failure_count") / total).alias("share"),
        F.row_number().over(w).cast("long").alias("repository_rank"),
    )


def daily_failure_counts(distinct: DataFrame) -> DataFrame:
    return distinct.groupBy(utc_day(F.col("occurred_at")).alias("day"), "failure_type").agg(
        count_rows().cast("long").alias("failure_count"),
        count_if(F.col("severity") == "CRITICAL").cast("long").alias("critical_count"),
    )


def hourly_failure_counts(distinct: DataFrame) -> DataFrame:
    start = utc_hour_start(F.col("occurred_at"))
    per_hour = distinct.groupBy(start.alias("window_start")).agg(
        count_rows().cast("long").alias("failure_count"),
        *[count_if(F.col("failure_stage") == s).cast("long").alias(f"{s}_count") for s in STAGES],
        F.count_distinct("repository").cast("long").alias("repository_count"),
    )
    return per_hour.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(MICROS_PER_HOUR)).alias("window_end"),
        "failure_count",
        "build_count",
        "test_count",
        "deploy_count",
        "repository_count",
    )


def _resource_columns(n: dict[str, Column], value: Callable[[str, float], Column]) -> list[Column]:
    """The value count, median and 95th percentile of CPU and memory use, in this order."""
    out = []
    for name, column in (("cpu", "cpu_usage_pct"), ("memory", "memory_usage_mb")):
        out += [n[column].cast("long").alias(f"{name}_n"), value(column, 0.5).alias(f"{name}_p50"), value(column, 0.95).alias(f"{name}_p95")]
    return out


def resource_percentiles(distinct: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of CPU and memory use per failure type."""
    columns = ["cpu_usage_pct", "memory_usage_mb"]
    rows = stored(distinct.select("failure_type", *columns), "resource-use")
    found = exact_percentiles(rows, "failure_type", columns, [0.5, 0.95])
    types = rows.select("failure_type").distinct().withColumns({c: F.lit(None) for c in ("column", "n", "share", "value")})

    def value(column: str, share: float) -> Column:
        return F.max(F.when((F.col("column") == column) & (F.col("share") == share), F.col("value")))

    n = {c: F.coalesce(F.max(F.when(F.col("column") == c, F.col("n"))), F.lit(0)) for c in columns}
    return found.unionByName(types).groupBy("failure_type").agg(*_resource_columns(n, value))


def approx_resource_percentiles(distinct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 95th percentile of CPU and memory use per failure type, in one pass."""
    n = {c: F.count(c) for c in ("cpu_usage_pct", "memory_usage_mb")}
    return distinct.groupBy("failure_type").agg(*_resource_columns(n, lambda column, share: F.percentile_approx(column, share, accuracy)))


def late_failures(distinct: DataFrame, lateness_seconds: float = 3600.0) -> DataFrame:
    """First arrivals that came more than ``lateness_seconds`` after they happened."""
    delay_micros = F.unix_micros("ingested_at") - F.unix_micros("occurred_at")
    return distinct.filter(delay_micros > F.lit(int(lateness_seconds * 1_000_000))).select(
        "failure_id",
        "repository",
        "occurred_at",
        "ingested_at",
        seconds_between(F.col("ingested_at"), F.col("occurred_at")).alias("delay_seconds"),
    )


def quarantine_reasons(failures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every failure row with ``reasons``: the sorted distinct rule failures."""
    flagged = catalog_flag(failures, catalog, "_known")
    checks = [
        F.when(~F.col("_known"), F.lit("unknown_type")),
        F.when(~F.coalesce(F.col("failure_stage").isin(*STAGES), F.lit(False)), F.lit("bad_stage")),
        F.when(~F.coalesce(F.col("severity").isin(*SEVERITIES), F.lit(False)), F.lit("bad_severity")),
        F.when(
            F.coalesce(F.col("cpu_usage_pct") < 0, F.lit(False)) | F.coalesce(F.col("memory_usage_mb") < 0, F.lit(False)),
            F.lit("negative_usage"),
        ),
    ]
    reasons = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return flagged.withColumn("reasons", reasons).drop("_known")


def failure_quarantine(failures: DataFrame, catalog: DataFrame) -> DataFrame:
    checked = quarantine_reasons(failures, catalog)
    return checked.filter(F.size("reasons") > 0).select("failure_id", "ingested_at", "reasons")


def split_quarantine(failures: DataFrame, catalog: DataFrame, path: str) -> None:
    """Write every row with its reasons to a new table at ``path``, partitioned by ``accepted``.

    Rows without a reason are accepted.  One pass writes both parts.
    """
    checked = quarantine_reasons(failures, catalog).withColumn("accepted", F.size("reasons") == 0)
    checked.write.partitionBy("accepted").parquet(path)


def uncatalogued_failure_types(failures: DataFrame, catalog: DataFrame) -> DataFrame:
    profiles = failures.groupBy("failure_type", "failure_stage", "severity").agg(count_rows().alias("n"))
    unknown = profiles.join(catalog.select("failure_type"), "failure_type", "left_anti")
    return unknown.groupBy("failure_type").agg(
        F.sum("n").cast("long").alias("row_count"),
        count_rows().cast("long").alias("profile_count"),
    )


def fold_key(c: Column) -> Column:
    """Strip leading/trailing Unicode white space and lower-case."""
    return simple_lower(F.regexp_replace(c, "^\\p{IsWhite_Space}+|\\p{IsWhite_Space}+$", ""))


def near_miss_failure_types(failures: DataFrame, catalog: DataFrame) -> DataFrame:
    keys = catalog.select("failure_type")
    per_type = failures.filter(F.col("failure_type").isNotNull()).groupBy("failure_type").agg(
        count_rows().cast("long").alias("row_count")
    )
    misses = per_type.join(keys, "failure_type", "left_anti").withColumn("_fold", fold_key(F.col("failure_type")))
    folded = keys.select(F.col("failure_type").alias("catalog_type"), fold_key(F.col("failure_type")).alias("_fold"))
    return misses.join(folded, "_fold", "inner").select("failure_type", "catalog_type", "row_count")


def ci_tool_stage_share(failures: DataFrame) -> DataFrame:
    """Stage split per CI tool.  The window runs over the aggregated pairs."""
    pairs = failures.groupBy("ci_tool", "failure_stage").agg(count_rows().cast("long").alias("row_count"))
    w = Window.partitionBy("ci_tool")
    return pairs.withColumn("tool_rows", F.sum("row_count").over(w).cast("long")).withColumn(
        "share", F.col("row_count") / F.col("tool_rows")
    )


def language_failure_matrix(distinct: DataFrame) -> DataFrame:
    return distinct.groupBy("language", "failure_type").agg(
        count_rows().cast("long").alias("failure_count"),
        F.avg("memory_usage_mb").alias("avg_memory"),
    )


def multi_failure_runs(distinct: DataFrame) -> DataFrame:
    runs = distinct.groupBy("run_id").agg(
        F.min("repository").alias("repository"),
        count_rows().cast("long").alias("failure_count"),
        F.sort_array(F.collect_set("failure_type")).alias("failure_types"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )
    return runs.filter(F.col("failure_count") >= 2).select(
        "run_id", "repository", "failure_count", "failure_types", "first_at", "last_at"
    )


def repository_failure_gaps(distinct: DataFrame) -> DataFrame:
    """Mean and longest gap between consecutive failures per repository.

    The mean needs no ordering: consecutive gaps telescope, so their sum is
    last - first.  The longest gap is taken without a window over a whole
    repository (one repository may hold a large share of all rows): windows
    run per (repository, UTC hour), and the gaps that cross hour boundaries
    come from a window over the per-hour first/last summary rows.
    """
    t = F.unix_micros("occurred_at")
    rows = distinct.select("repository", t.alias("t"), F.floor(t / F.lit(MICROS_PER_HOUR)).alias("hour"))
    w_in = Window.partitionBy("repository", "hour").orderBy("t")
    inner = (
        rows.withColumn("gap", F.col("t") - F.lag("t").over(w_in))
        .groupBy("repository", "hour")
        .agg(F.min("t").alias("lo"), F.max("t").alias("hi"), F.max("gap").alias("inner_gap"), count_rows().alias("n"))
    )
    w_across = Window.partitionBy("repository").orderBy("hour")
    per_hour = inner.withColumn("cross_gap", F.col("lo") - F.lag("hi").over(w_across))
    per_repo = per_hour.groupBy("repository").agg(
        F.sum("n").cast("long").alias("failure_count"),
        F.min("lo").alias("first_t"),
        F.max("hi").alias("last_t"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("max_gap"),
    )
    return per_repo.select(
        "repository",
        "failure_count",
        F.when(
            F.col("failure_count") > 1,
            (F.col("last_t") - F.col("first_t")) / F.lit(1_000_000.0) / (F.col("failure_count") - 1),
        ).alias("mean_gap_seconds"),
        F.when(F.col("failure_count") > 1, F.coalesce(F.col("max_gap"), F.lit(0)) / F.lit(1_000_000.0)).alias(
            "max_gap_seconds"
        ),
    )


def stage_severity_rollup(failures: DataFrame) -> DataFrame:
    """Row counts per (stage, severity), per stage and in total, in one rollup."""
    rolled = failures.rollup("failure_stage", "severity").agg(
        count_rows().cast("long").alias("row_count"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "stage_severity").when(F.col("_gid") == 1, "stage").otherwise("total")
    return rolled.select(level.alias("level"), "failure_stage", "severity", "row_count")


def repository_top_failure_type(distinct: DataFrame) -> DataFrame:
    """Most frequent non-null type per repository; ties go to the smallest type."""
    pairs = distinct.groupBy("repository", "failure_type").agg(count_rows().alias("n"))
    known = F.col("failure_type").isNotNull()
    # min over (-count, type): highest count first, then smallest type by code point.
    order = F.when(known, F.struct((-F.col("n")).alias("neg_n"), F.col("failure_type").alias("t")))
    per_repo = pairs.groupBy("repository").agg(
        F.min(order).alias("best"),
        F.sum("n").cast("long").alias("repository_failures"),
    )
    return per_repo.filter(F.col("best").isNotNull()).select(
        "repository",
        F.col("best.t").alias("failure_type"),
        (-F.col("best.neg_n")).cast("long").alias("type_count"),
        "repository_failures",
    )


def weekly_failure_trend(distinct: DataFrame) -> DataFrame:
    weekly = distinct.groupBy(utc_week_monday(F.col("occurred_at")).alias("week_start"), "failure_type").agg(
        count_rows().cast("long").alias("failure_count")
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("_next_week"),
        F.col("failure_type").alias("_type"),
        F.col("failure_count").alias("prev_week_count"),
    )
    cond = (weekly["week_start"] == prev["_next_week"]) & weekly["failure_type"].eqNullSafe(prev["_type"])
    return weekly.join(prev, cond, "left").select(
        "week_start",
        "failure_type",
        "failure_count",
        F.coalesce("prev_week_count", F.lit(0)).cast("long").alias("prev_week_count"),
    )


def resource_correlation(distinct: DataFrame) -> DataFrame:
    pairs = distinct.filter(F.col("cpu_usage_pct").isNotNull() & F.col("memory_usage_mb").isNotNull())
    out = pairs.groupBy("failure_type").agg(
        count_rows().cast("long").alias("pair_count"),
        F.corr("cpu_usage_pct", "memory_usage_mb").alias("r"),
    )
    ok = (F.col("pair_count") >= 2) & F.col("r").isNotNull() & ~F.isnan("r")
    return out.select("failure_type", "pair_count", F.when(ok, F.col("r")).alias("correlation"))


def repository_daily_failures(distinct: DataFrame) -> DataFrame:
    return distinct.groupBy("repository", utc_day(F.col("occurred_at")).alias("day")).agg(
        count_rows().cast("long").alias("failure_count"),
        F.count_distinct("run_id").cast("long").alias("run_count"),
        count_if(F.col("severity").isin("HIGH", "CRITICAL")).cast("long").alias("high_count"),
        F.avg("cpu_usage_pct").alias("avg_cpu"),
    )


def approx_distinct_repositories_per_type(failures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct repositories per type (mergeable, fixed memory)."""
    return failures.groupBy("failure_type").agg(
        F.approx_count_distinct("repository", rsd).cast("double").alias("repository_estimate"),
        count_rows().cast("long").alias("row_count"),
    )


def frequent_error_messages(failures: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Messages holding at least ``min_share`` of all non-null messages, counted exactly.

    Heavy hitters in two passes that never shuffle message text for the
    long tail: pass one counts 64-bit message hashes (map-side combined, so
    a hot message costs one row per task); a hash whose count reaches the
    threshold is a candidate, and there are at most ``1 / min_share`` of
    them (a hash count is never below the count of a message it covers), so
    broadcasting the candidates is bounded by the parameter.  Pass two
    counts the exact messages behind the candidate hashes, which also
    resolves hash collisions.
    """
    msgs = failures.select("error_message").filter(F.col("error_message").isNotNull())
    hashed = msgs.select(F.xxhash64("error_message").alias("_h"), "error_message")
    total = hashed.agg(count_rows()).scalar()
    per_hash = hashed.groupBy("_h").agg(count_rows().alias("_c"))
    candidates = per_hash.withColumn("_n", total).filter(F.col("_c") >= F.lit(min_share) * F.col("_n"))
    exact = (
        hashed.join(F.broadcast(candidates.select("_h", "_n")), "_h", "inner")
        .groupBy("error_message", "_n")
        .agg(count_rows().alias("_c"))
    )
    return exact.filter(F.col("_c") >= F.lit(min_share) * F.col("_n")).select(
        "error_message", F.col("_c").cast("double").alias("estimated_count")
    )


def error_signature(message: Column) -> Column:
    """The first line of a message with every number as 0 and every run of white space as one space."""
    line = F.regexp_replace(F.substring_index(message, "\n", 1), "[0-9]+", "0")
    return F.trim(F.regexp_replace(line, "[\\t\\x0B-\\x0D ]+", " "))


def error_signatures(failures: DataFrame) -> DataFrame:
    """Distinct failures per signature of their message.

    Messages are cut to their signatures before copies are removed, so stack traces aren't shuffled.
    """
    signed = failures.withColumn("error_message", error_signature(F.col("error_message")))
    known = distinct_failures(signed, with_count=False).filter(F.col("error_message").isNotNull())
    return known.groupBy(F.col("error_message").alias("signature")).agg(
        count_rows().alias("failure_count"),
        F.count_distinct("repository").alias("repository_count"),
        F.min("occurred_at").alias("first_seen"),
        F.max("occurred_at").alias("last_seen"),
        F.sort_array(F.collect_set("failure_type")).alias("failure_types"),
    )


def failure_surges(distinct: DataFrame, deviations: int = 3, hours: int = 168) -> DataFrame:
    """Hours in which a failure type is more than ``deviations`` standard deviations above its
    mean over the ``hours`` before.

    Both sides are multiplied by ``hours`` and squared, so that the limit is compared in whole numbers.
    """
    per_hour = distinct.groupBy("failure_type", utc_hour_start(F.col("occurred_at")).alias("hour_start")).agg(
        count_rows().alias("failure_count"), F.count_distinct("repository").alias("repository_count")
    )
    per_hour = per_hour.withColumn("hour", F.expr(f"unix_micros(hour_start) div {MICROS_PER_HOUR}"))
    before = Window.partitionBy("failure_type").orderBy("hour").rangeBetween(-hours, -1)
    n = F.col("failure_count").cast("decimal(18,0)")
    sums = per_hour.select(
        "*",
        F.coalesce(F.sum("failure_count").over(before), F.lit(0)).cast("decimal(18,0)").alias("total"),
        F.coalesce(F.sum(n * n).over(before), F.lit(0)).cast("decimal(34,0)").alias("squares"),
    )
    above = (n * hours - F.col("total")).cast("decimal(18,0)")
    spread = F.col("squares") * hours - F.col("total") * F.col("total")
    first = per_hour.agg(F.min("hour")).scalar()
    surge = (F.col("hour") >= first + hours) & (above > 0) & (above * above > spread * deviations**2)
    return sums.filter(surge).select(
        "failure_type",
        "hour_start",
        "failure_count",
        (F.col("total").cast("double") / hours).alias("baseline_mean"),
        "repository_count",
    )


def failure_type_normalisation_map(failures: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """The catalogued type of every stored failure type, by the first rule that finds one.

    ``exact`` compares the texts, ``folded`` ignores case and outer white space, and ``alias``
    goes over one alias, folded as well.  All joins are between distinct types.
    """
    stored = failures.filter(F.col("failure_type").isNotNull()).groupBy("failure_type").agg(count_rows().alias("row_count"))
    exact = catalog.select("failure_type", F.col("failure_type").alias("exact")).distinct()
    folded = catalog.groupBy(fold_key(F.col("failure_type")).alias("fold")).agg(F.min("failure_type").alias("folded"))
    named = aliases.select(fold_key(F.col("alias")).alias("alias_fold"), fold_key(F.col("failure_type")).alias("fold"))
    named = named.join(folded, "fold").groupBy(F.col("alias_fold").alias("fold")).agg(F.min("folded").alias("named"))
    found = (
        stored.withColumn("fold", fold_key(F.col("failure_type")))
        .join(exact, "failure_type", "left")
        .join(folded, "fold", "left")
        .join(named, "fold", "left")
    )
    rule = F.when(F.col("exact").isNotNull(), "exact").when(F.col("folded").isNotNull(), "folded")
    rule = rule.when(F.col("named").isNotNull(), "alias").otherwise("none")
    return found.select("failure_type", F.coalesce("exact", "folded", "named").alias("normalised_type"), rule.alias("rule"), "row_count")
