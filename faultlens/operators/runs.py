"""Analytics over the history of pipeline runs, passed runs included.

Outages and streaks are series of failed runs between two passed ones.  Every run is tagged
with the latest passed run before it in its repository; the runs with one tag are one spell.
The tag comes from a window per repository and hour, and from a window over the hours where
an hour has no earlier passed run.  So no task ever sorts the whole history of a repository.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR, seconds_between, utc_hour_start
from ..session import stored


def failed() -> Column:
    return F.col("outcome").eqNullSafe(F.lit("failure"))


def passed() -> Column:
    return F.col("outcome").eqNullSafe(F.lit("success"))


def _place() -> Column:
    """A run's place in the order of its repository."""
    return F.struct("started_at", "run_id")


def with_last_pass(runs: DataFrame) -> DataFrame:
    """Add ``last_pass``: start and id of the latest passed run before this one, or null."""
    tagged = runs.withColumn("hour", utc_hour_start(F.col("started_at")))
    pass_place = F.when(passed(), _place())
    hours = tagged.groupBy("repository", "hour").agg(F.max(pass_place).alias("hour_pass"))
    earlier = Window.partitionBy("repository").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("repository", "hour", F.max("hour_pass").over(earlier).alias("earlier_pass"))
    before = Window.partitionBy("repository", "hour").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("near_pass", F.max(pass_place).over(before))
        .join(hours, ["repository", "hour"])
        .withColumn("last_pass", F.coalesce("near_pass", "earlier_pass"))
        .drop("hour", "near_pass", "earlier_pass")
    )


def with_failure_types(runs: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per run and distinct failure type of it; ``nth`` is 0 in the first row of each run."""
    types = failures.where("failure_type IS NOT NULL").groupBy("run_id").agg(F.collect_set("failure_type").alias("types"))
    kept = runs.join(types, "run_id", "left")
    return kept.select(*runs.columns, F.posexplode_outer("types").alias("nth", "failure_type")).withColumn(
        "nth", F.coalesce("nth", F.lit(0))
    )


def _count_runs(kind: Column) -> Column:
    return F.count(F.when(kind & (F.col("nth") == 0), F.lit(1)))


def _types_of_failed() -> Column:
    return F.sort_array(F.collect_set(F.when(failed(), F.col("failure_type"))))


def repository_outages(runs: DataFrame, failures: DataFrame) -> DataFrame:
    """Each unbroken series of failed runs, with the passed run that ended it and the failure types seen.

    Runs that neither failed nor passed are left out.
    """
    spells = with_failure_types(with_last_pass(runs.where(failed() | passed())), failures)
    outages = spells.groupBy("repository", "last_pass").agg(
        F.min(F.when(failed(), _place())).alias("first"),
        _count_runs(failed()).alias("failed_runs"),
        F.min(F.when(passed(), F.col("started_at"))).alias("recovered_at"),
        _types_of_failed().alias("failure_types"),
    )
    return outages.where("failed_runs > 0").select(
        F.col("first.run_id").alias("first_run_id"),
        "repository",
        F.col("first.started_at").alias("started_at"),
        "failed_runs",
        "recovered_at",
        seconds_between(F.col("recovered_at"), F.col("first.started_at")).alias("recovery_seconds"),
        "failure_types",
    )


def repository_failure_streaks(runs: DataFrame) -> DataFrame:
    """The longest series of failed runs of every repository, the earliest of equally long ones."""
    failure = F.when(failed(), _place())
    spells = with_last_pass(runs).groupBy("repository", "last_pass").agg(
        F.count(failure).alias("n"), F.min(failure).alias("first"), F.max(failure).alias("last")
    )
    longest = F.min(F.when(F.col("n") > 0, F.struct((-F.col("n")).alias("order"), "first", "last")))
    return spells.groupBy("repository").agg(longest.alias("s")).select(
        "repository",
        F.coalesce(-F.col("s.order"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("s.first.run_id").alias("first_run_id"),
        F.col("s.last.run_id").alias("last_run_id"),
        F.col("s.first.started_at").alias("first_started_at"),
        F.col("s.last.started_at").alias("last_started_at"),
    )


def flaky_commits(runs: DataFrame, failures: DataFrame) -> DataFrame:
    """Commits with both failed and passed runs, and the failure types of the failed ones."""
    ended = runs.where(F.col("commit_sha").isNotNull() & (failed() | passed()))
    commits = with_failure_types(ended, failures).groupBy("repository", "commit_sha").agg(
        _count_runs(failed()).alias("failed_runs"),
        _count_runs(passed()).alias("passed_runs"),
        _types_of_failed().alias("failure_types"),
    )
    return commits.where("failed_runs > 0 AND passed_runs > 0").select(
        "repository", "commit_sha", "failed_runs", "passed_runs", "failure_types"
    )


def outage_recovery_curves(outages: DataFrame, runs: DataFrame) -> DataFrame:
    """How likely an outage is to be still open after each hour, per failure type and overall.

    Outages that haven't ended count for as long as they have lasted.  The windows run over one
    row per group and hour.
    """
    now = runs.agg(F.max("started_at")).scalar()
    lasted = F.unix_micros(F.coalesce("recovered_at", now)) - F.unix_micros("started_at")
    groups = F.explode(F.concat("failure_types", F.array(F.lit(None).cast("string"))))
    each = outages.select(groups.alias("failure_type"), F.floor(lasted / MICROS_PER_HOUR).alias("hours"), F.col("recovered_at").isNotNull().alias("ended"))
    hourly = each.groupBy("failure_type", "hours").agg(F.count(F.lit(1)).alias("outages"), F.count(F.when(F.col("ended"), 1)).alias("recovered"))
    group = Window.partitionBy("failure_type")
    later = group.orderBy(F.desc("hours")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risky = hourly.withColumn("at_risk", F.sum("outages").over(later)).where("recovered > 0")
    stays = F.product(1 - F.col("recovered") / F.col("at_risk")).over(group.orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return risky.select("failure_type", "hours", "at_risk", "recovered", stays.alias("open_share"))


def run_record_mismatches(runs: DataFrame, failures: DataFrame) -> DataFrame:
    """Runs on which the list of runs and the failure records disagree, with the ``problems``."""
    repositories = F.min("repository").alias("low"), F.max("repository").alias("high")
    records = failures.groupBy("run_id").agg(F.count_distinct("failure_id").alias("failures"), *repositories)
    both = runs.select("run_id", "repository", "outcome", F.lit(True).alias("listed")).join(records, "run_id", "full")
    recorded = F.col("failures").isNotNull()
    checks = {
        "no_records": failed() & ~recorded,
        "other_repository": recorded & ((F.col("low") != F.col("repository")) | (F.col("high") != F.col("repository"))),
        "passed": passed() & recorded,
        "unlisted": F.col("listed").isNull(),
    }
    problems = F.filter(F.array(*(F.when(check, F.lit(name)) for name, check in checks.items())), lambda p: p.isNotNull())
    return both.select("run_id", problems.alias("problems"), "outcome", F.coalesce("failures", F.lit(0)).cast("long").alias("failure_count")).where("size(problems) > 0")


def recurring_failure_sets(distinct: DataFrame, rarity: int = 2000) -> DataFrame:
    """Sets of failure types that at least one in ``rarity`` runs has, with how much more often than by chance.

    The sets are mined from the types of each run, which are few however many failures it has.
    """
    typed = distinct.where("failure_type IS NOT NULL").select("run_id", "failure_type")
    baskets = stored(typed.groupBy("run_id").agg(F.collect_set("failure_type").alias("items")).select("items"), "run-failure-types")
    runs, mixed = baskets.agg(F.count(F.lit(1)), F.count(F.when(F.size("items") > 1, 1))).first()
    least = max(1, -(-runs // rarity))
    if not mixed:
        return baskets.limit(0).select(F.col("items").alias("failure_types"), F.lit(0).cast("long").alias("run_count"), F.lit(0.0).alias("lift"))
    found = FPGrowth(minSupport=(least - 0.5) / mixed).fit(baskets.where("size(items) > 1")).freqItemsets.where("size(items) > 1")
    singles = baskets.select(F.explode("items").alias("type")).groupBy("type").agg((F.count(F.lit(1)) / runs).alias("share"))
    sets = found.select(F.array_sort("items").alias("failure_types"), F.col("freq").alias("run_count"))
    expected = sets.select("*", F.explode("failure_types").alias("type")).join(singles, "type").groupBy("failure_types", "run_count").agg((F.product("share") * runs).alias("expected"))
    return expected.select("failure_types", "run_count", (F.col("run_count") / F.col("expected")).alias("lift"))


def open_runs(runs: DataFrame) -> DataFrame:
    """Of each repository, the last passed run and the failed runs after it.

    Nothing that arrives later can make the other runs matter again, whatever its order.
    """
    ended = runs.where(failed() | passed())
    last = ended.where(passed()).groupBy("repository").agg(F.max(_place()).alias("last_pass"))
    kept = ended.join(last, "repository", "left").where(F.col("last_pass").isNull() | (_place() >= F.col("last_pass")))
    return kept.select("repository", "run_id", "started_at", "outcome")


def repository_status(open_ones: DataFrame) -> DataFrame:
    """Which repositories fail now, and since when, from their ``open_runs``."""
    board = open_ones.groupBy("repository").agg(
        F.max(_place()).alias("last"),
        F.count(F.when(failed(), F.lit(1))).alias("failing_runs"),
        F.min(F.when(failed(), F.col("started_at"))).alias("failing_since"),
    )
    return board.select(
        "repository",
        (F.col("failing_runs") > 0).alias("failing"),
        "failing_runs",
        "failing_since",
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.started_at").alias("last_started_at"),
    )
