"""Message templates: error messages with a wildcard for each word that varies.

Failures are counted per signature first.  A word is fixed at its position if enough failures have
it there among messages of the same length.  Signatures with the same fixed words are one template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .failures import count_if, count_rows, distinct_failures, error_signature


def signed_failures(failures: DataFrame) -> DataFrame:
    """Distinct failures with a message, with its ``signature`` in place of the message."""
    signed = failures.withColumn("error_message", error_signature(F.col("error_message")))
    return distinct_failures(signed, with_count=False).where("error_message IS NOT NULL").withColumnRenamed("error_message", "signature")


def signature_templates(signatures: DataFrame, rarity: int = 100) -> DataFrame:
    """The ``template`` of every ``signature``, given how many failures (``n``) each has.

    A word is fixed if at least one in ``rarity`` of all failures has it at its place.
    """
    places = signatures.select("signature", "n", F.posexplode(F.split("signature", " ")).alias("at", "word")).withColumn("length", F.size(F.split("signature", " ")))
    total = signatures.agg(F.sum("n")).scalar()
    # At most ``rarity`` words can be fixed at any one place, so this stays small.
    fixed = places.groupBy("length", "at", "word").agg(F.sum("n").alias("n")).where(F.col("n") * rarity >= total).withColumn("fixed", F.lit(True)).drop("n")
    marked = places.join(fixed, ["length", "at", "word"], "left")
    shown = F.when(F.col("fixed") | (F.col("signature") == ""), F.col("word")).otherwise("*")
    words = marked.groupBy("signature").agg(F.array_sort(F.collect_list(F.struct("at", shown.alias("word")))).alias("words"))
    return words.select("signature", F.array_join("words.word", " ").alias("template"))


def error_templates(failures: DataFrame, rarity: int = 100) -> DataFrame:
    """Every template with its failures, signatures, repositories and failure types."""
    counts = stored(signed_failures(failures).groupBy("signature", "repository", "failure_type").agg(count_rows().alias("n")), "signature-counts")
    templates = signature_templates(counts.groupBy("signature").agg(F.sum("n").alias("n")), rarity)
    return counts.join(templates, "signature").groupBy("template").agg(
        F.sum("n").alias("failure_count"),
        F.count_distinct("signature").alias("signature_count"),
        F.count_distinct("repository").alias("repository_count"),
        F.array_sort(F.collect_set("failure_type")).alias("failure_types"),
    )


def errors_cured_by_rerun(runs: DataFrame, failures: DataFrame, rarity: int = 100) -> DataFrame:
    """How often the next run of the same commit passed, for each template that failed runs show."""
    signed = stored(signed_failures(failures).groupBy("signature", "run_id").agg(count_rows().alias("n")), "run-signatures")
    templates = signature_templates(signed.groupBy("signature").agg(F.sum("n").alias("n")), rarity)
    shown = signed.join(templates, "signature").select("run_id", "template").distinct()
    ended = runs.where("commit_sha IS NOT NULL AND outcome IN ('failure', 'success')")
    following = F.lead("outcome").over(Window.partitionBy("repository", "commit_sha").orderBy("started_at", "run_id"))
    failed = ended.withColumn("rerun", following).where("outcome = 'failure'")
    counts = failed.join(shown, "run_id").groupBy("template").agg(
        count_rows().alias("failed_runs"), F.count("rerun").alias("rerun_runs"), count_if(F.col("rerun") == "success").alias("cured_runs")
    )
    return counts.withColumn("cure_share", F.try_divide("cured_runs", "rerun_runs"))
