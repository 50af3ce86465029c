"""Validation of raw create-request bodies of the user service.

Outcomes, first that applies: too_large (over the byte limit), malformed
(not one JSON object or array), name_required, email_required,
invalid_email, created.  Each body is independent, so the job is a single
narrow stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload_json import inspect_json_body
from ..functions.rules import is_valid_email

MAX_BODY_BYTES = 1_048_576


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Each body parsed: malformed flag, and kind and value of name and email."""
    p = payloads.withColumn("_p", inspect_json_body(F.col("body")))
    return p.select(
        "seq",
        F.col("_p.malformed").alias("malformed"),
        F.col("_p.name_kind").alias("name_kind"),
        F.col("_p.name_value").alias("name_value"),
        F.col("_p.email_kind").alias("email_kind"),
        F.col("_p.email_value").alias("email_value"),
    )


def payload_outcomes(
    payloads: DataFrame, max_bytes: int = MAX_BODY_BYTES, keep_bytes: bool = False, keep_body: bool = False
) -> DataFrame:
    """One outcome per body, with name and email for created rows.

    Bodies over the limit are not handed to the parser at all.
    """
    size = F.coalesce(F.octet_length("body"), F.lit(0))
    too_large = size > F.lit(max_bytes)
    p = payloads.withColumn("_bytes", size).withColumn(
        "_p", inspect_json_body(F.when(~too_large, F.col("body")))
    )
    email_ok = (F.col("_p.email_kind") == "string") & is_valid_email(F.col("_p.email_value"))
    outcome = (
        F.when(F.col("_bytes") > F.lit(max_bytes), "too_large")
        .when(F.col("_p.malformed"), "malformed")
        .when(F.col("_p.name_falsy"), "name_required")
        .when(F.col("_p.email_falsy"), "email_required")
        .when(~email_ok, "invalid_email")
        .otherwise("created")
    )
    out = p.withColumn("outcome", outcome)
    created = F.col("outcome") == "created"
    cols = [
        "seq",
        "outcome",
        F.when(created, F.col("_p.name_json")).alias("name"),
        F.when(created, F.col("_p.email_value")).alias("email"),
    ]
    if keep_bytes:
        cols.append(F.col("_bytes").cast("long").alias("body_bytes"))
    if keep_body:
        cols.append("body")
    return out.select(*cols)


def payload_outcome_summary(outcomes_with_bytes: DataFrame) -> DataFrame:
    return outcomes_with_bytes.groupBy("outcome").agg(
        F.count(F.lit(1)).cast("long").alias("payload_count"),
        F.sum("body_bytes").cast("long").alias("total_bytes"),
    )


def payload_duplicate_bodies(outcomes_with_body: DataFrame) -> DataFrame:
    """Bodies sent more than once: how often, by which requests, how many users created.

    Groups on the SHA-256 digest and byte length of the body, so the shuffle
    carries 40 bytes per distinct body instead of bodies up to the size limit;
    the partial aggregate before the exchange folds a hot body on the map side.
    Requests without a body are not duplicates of one another and are left out.
    """
    has_body = outcomes_with_body.where(F.col("body").isNotNull())
    return (
        has_body.groupBy(
            F.sha2(F.col("body"), 256).alias("body_sha256"),
            F.octet_length("body").cast("long").alias("body_bytes"),
        )
        .agg(
            F.count(F.lit(1)).cast("long").alias("send_count"),
            F.sum(F.when(F.col("outcome") == "created", 1).otherwise(0)).cast("long").alias("created_users"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("send_count") > 1)
    )
