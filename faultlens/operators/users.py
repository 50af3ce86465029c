"""Bulk jobs over the user service: validation, id allocation and the ordered
create / get / delete log, all as joins and aggregations.

The service applies requests one at a time.  Because ids are never reused and
there is no update, every user has exactly one lifetime: it is *born* at the
seq of its create (or before every change, for a user of the starting
snapshot) and *dies* at the first delete that targets it after its birth.
Every outcome then follows from equi-joins on the user id:

* a create is ``created`` when it passes the rules; created rows get
  consecutive ids in seq order (bucketed numbering, no global window);
* a delete at seq ``s`` is ``deleted`` exactly when ``s`` is its target's
  death seq;
* a get at seq ``s`` is ``found`` when its target was born before ``s`` and
  has not died by ``s``.

Skew: one user may receive a large share of all gets and deletes.  Deletes
against starting users are pre-aggregated per target (``min(seq)``, combined
map-side) before they meet the user table, and the per-request lookup join
relies on adaptive execution splitting the hot partition of the request side
(``spark.sql.adaptive.skewJoin.enabled``), so no task holds all requests of the
hot user together with its lookup row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import is_blank, is_valid_email, parse_request_id, simple_lower
from .numbering import consecutive_numbers

CREATE_OUTCOMES = ("created", "name_required", "email_required", "invalid_email")


def start_id(users: DataFrame, next_id: int | None = None) -> DataFrame:
    """One-row table ``start_id``: the parameter, or one more than the largest id."""
    if next_id is not None:
        return users.sparkSession.range(1).select(F.lit(int(next_id)).cast("long").alias("start_id"))
    return users.agg(F.coalesce(F.max("id") + 1, F.lit(1)).cast("long").alias("start_id"))


def create_outcome(name: Column, email: Column) -> Column:
    """First failing rule of a create request, or 'created'."""
    return (
        F.when(is_blank(name), F.lit("name_required"))
        .when(is_blank(email), F.lit("email_required"))
        .when(~is_valid_email(email), F.lit("invalid_email"))
        .otherwise(F.lit("created"))
    )


def normalized_request_ids(changes: DataFrame) -> DataFrame:
    """Get and delete requests with the id their path names (null when none)."""
    return changes.filter(F.col("op").isin("get", "delete")).select(
        "seq", "op", "raw_id", parse_request_id(F.col("raw_id")).alias("target_id")
    )


def assign_ids(accepted: DataFrame, first_id: DataFrame, order_col: str = "seq") -> DataFrame:
    """Give accepted rows ids first_id, first_id + 1, ... in ``order_col`` order.

    ``first_id`` is a one-row table with column ``start_id``; it enters the
    plan as a scalar subquery, evaluated once.
    """
    start = first_id.select("start_id").scalar()
    return consecutive_numbers(accepted, order_col, "id", start=start)


def created_users(changes: DataFrame, first_id: DataFrame) -> DataFrame:
    """Creates that pass the rules, with their new ids: id, seq, name, email."""
    creates = changes.filter(F.col("op") == "create").select("seq", "name", "email")
    accepted = creates.filter(create_outcome(F.col("name"), F.col("email")) == "created")
    return assign_ids(accepted, first_id).select("id", "seq", "name", "email")


def user_lifetimes_from(users: DataFrame, created: DataFrame, requests: DataFrame, first_id: DataFrame) -> DataFrame:
    """id, created_seq, deleted_seq for every user that ever existed.

    Deletes of starting users are reduced to ``min(seq)`` per target before
    the join (map-side combine, so a hot target costs one row per task).
    Created ids all lie at or above ``start_id``; only deletes in that range
    are matched against creation seqs.
    """
    deletes = requests.filter((F.col("op") == "delete") & F.col("target_id").isNotNull()).select(
        F.col("target_id").alias("id"), "seq"
    )
    first_delete = deletes.groupBy("id").agg(F.min("seq").alias("deleted_seq"))
    start_users = users.select("id", F.lit(None).cast("long").alias("created_seq")).join(
        first_delete, "id", "left"
    )
    late_deletes = deletes.filter(F.col("id") >= first_id.select("start_id").scalar())
    born = created.select("id", F.col("seq").alias("created_seq"))
    new_deaths = (
        born.join(late_deletes, "id", "inner")
        .filter(F.col("seq") > F.col("created_seq"))
        .groupBy("id")
        .agg(F.min("seq").alias("deleted_seq"))
    )
    new_users = born.join(new_deaths, "id", "left")
    return start_users.unionByName(new_users).select(
        "id", F.col("created_seq").cast("long"), F.col("deleted_seq").cast("long")
    )


def _apply(users: DataFrame, changes: DataFrame, next_id: int | None = None):
    first_id = start_id(users, next_id)
    created = created_users(changes, first_id)
    requests = normalized_request_ids(changes)
    lifetimes = user_lifetimes_from(users, created, requests, first_id)
    return first_id, created, requests, lifetimes


def user_lifetimes(users: DataFrame, changes: DataFrame, next_id: int | None = None) -> DataFrame:
    return _apply(users, changes, next_id)[3]


def user_change_outcomes(users: DataFrame, changes: DataFrame, next_id: int | None = None) -> DataFrame:
    """One outcome per change: seq, op, outcome, user_id, name, email."""
    first_id, created, requests, lifetimes = _apply(users, changes, next_id)

    creates = changes.filter(F.col("op") == "create").select(
        "seq", "op", create_outcome(F.col("name"), F.col("email")).alias("outcome")
    )
    create_rows = creates.join(created, "seq", "left").select(
        "seq",
        "op",
        "outcome",
        F.col("id").alias("user_id"),
        "name",
        "email",
    )

    records = users.select("id", "name", "email").unionByName(created.select("id", "name", "email"))
    people = lifetimes.join(records, "id", "inner")
    s = F.col("seq")
    alive = (F.col("created_seq").isNull() | (F.col("created_seq") < s)) & (
        F.col("deleted_seq").isNull() | (s <= F.col("deleted_seq"))
    )
    hit = F.col("id").isNotNull() & alive & (
        ((F.col("op") == "get") & (F.col("deleted_seq").isNull() | (s < F.col("deleted_seq"))))
        | ((F.col("op") == "delete") & (s == F.col("deleted_seq")))
    )
    looked_up = requests.join(people, requests["target_id"] == people["id"], "left").withColumn("_hit", hit)
    outcome = F.when(F.col("_hit"), F.when(F.col("op") == "get", "found").otherwise("deleted")).otherwise("not_found")
    request_rows = looked_up.select(
        "seq",
        "op",
        outcome.alias("outcome"),
        F.when(F.col("_hit"), F.col("id")).alias("user_id"),
        F.when(F.col("_hit"), F.col("name")).alias("name"),
        F.when(F.col("_hit"), F.col("email")).alias("email"),
    )
    return create_rows.unionByName(request_rows).select(
        F.col("seq").cast("long"), "op", "outcome", F.col("user_id").cast("long"), "name", "email"
    )


def user_snapshot_after_changes(users: DataFrame, changes: DataFrame, next_id: int | None = None) -> DataFrame:
    """Users alive after the last change: id, name, email as stored or requested."""
    _, created, _, lifetimes = _apply(users, changes, next_id)
    survivors = lifetimes.filter(F.col("deleted_seq").isNull()).select("id")
    records = users.select("id", "name", "email").unionByName(created.select("id", "name", "email"))
    return records.join(survivors, "id", "left_semi")


def next_user_id_after_changes(users: DataFrame, changes: DataFrame, next_id: int | None = None) -> DataFrame:
    """start_id, created_count and next_id = start_id + created_count (deletes never lower it)."""
    first_id = start_id(users, next_id)
    creates = changes.filter(F.col("op") == "create")
    n = creates.agg(F.count(F.when(create_outcome(F.col("name"), F.col("email")) == "created", 1)).alias("created_count"))
    return first_id.select(
        "start_id",
        n.scalar().cast("long").alias("created_count"),
        (F.col("start_id") + n.scalar()).cast("long").alias("next_id"),
    )


def change_outcome_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("op", "outcome").agg(F.count(F.lit(1)).cast("long").alias("change_count"))


def snapshot_lookups(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Every get answered against the starting snapshot alone."""
    gets = normalized_request_ids(changes).filter(F.col("op") == "get")
    found = users.select(F.col("id").alias("_id"), "name", "email")
    joined = gets.join(found, gets["target_id"] == found["_id"], "left")
    return joined.select(
        "seq",
        "target_id",
        F.when(F.col("_id").isNotNull(), "found").otherwise("not_found").alias("outcome"),
        "name",
        "email",
    )


def snapshot_delete_outcomes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Deletes alone against the snapshot: the first delete of an existing id wins.

    The winning seq per target is a map-side-combined ``min``, so a hot
    target adds one row per task to the shuffle, not one row per request.
    """
    deletes = normalized_request_ids(changes).filter(F.col("op") == "delete")
    first = (
        deletes.filter(F.col("target_id").isNotNull())
        .groupBy("target_id")
        .agg(F.min("seq").alias("_win"))
        .join(users.select(F.col("id").alias("target_id")), "target_id", "left_semi")
    )
    joined = deletes.join(first, "target_id", "left")
    return joined.select(
        "seq",
        "target_id",
        F.when(F.col("seq") == F.col("_win"), "deleted").otherwise("not_found").alias("outcome"),
    )


def hot_user_requests(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested target ids (a top-k report)."""
    req = normalized_request_ids(changes).filter(F.col("target_id").isNotNull())
    per_id = req.groupBy("target_id").agg(
        F.count(F.lit(1)).cast("long").alias("request_count"),
        F.count(F.when(F.col("op") == "get", 1)).cast("long").alias("get_count"),
        F.count(F.when(F.col("op") == "delete", 1)).cast("long").alias("delete_count"),
    )
    order = [F.col("request_count").desc(), F.col("target_id").asc()]
    top = per_id.orderBy(*order).limit(n)
    return top.withColumn("request_rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def list_users(users: DataFrame) -> DataFrame:
    """Users with ``position`` 1..N by ascending id (bucketed, no global window)."""
    return consecutive_numbers(users.select("id", "name", "email"), "id", "position")


def email_domain_counts(users: DataFrame) -> DataFrame:
    """Users per lower-cased domain (text after the last '@'; null without '@')."""
    email = F.col("email")
    domain = F.when(email.contains("@"), simple_lower(F.substring_index(email, "@", -1)))
    return users.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).cast("long").alias("user_count"))


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """Lower-cased emails shared by two or more users, with their ids.

    Groups are filtered on a count first, so only ids of repeated keys are
    collected; the largest list is bounded by the most repeated address.
    """
    keyed = users.select(simple_lower(F.col("email")).alias("email_key"), "id")
    counts = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("user_count")).filter(F.col("user_count") >= 2)
    shared = keyed.join(counts.select("email_key"), "email_key", "left_semi")
    return shared.groupBy("email_key").agg(
        F.count(F.lit(1)).cast("long").alias("user_count"),
        F.sort_array(F.collect_list("id")).alias("user_ids"),
    )


def create_email_validity(changes: DataFrame) -> DataFrame:
    """Distinct non-null create emails, whether each passes the rule, and how often it was sent."""
    emails = changes.filter((F.col("op") == "create") & F.col("email").isNotNull())
    per_email = emails.groupBy("email").agg(F.count(F.lit(1)).cast("long").alias("request_count"))
    return per_email.select("email", is_valid_email(F.col("email")).alias("valid"), "request_count")


def users_created_from_payloads(outcomes: DataFrame, users: DataFrame, next_id: int | None = None) -> DataFrame:
    """Created payloads with consecutive ids from ``next_id`` in seq order."""
    accepted = outcomes.filter(F.col("outcome") == "created").select("seq", "name", "email")
    return assign_ids(accepted, start_id(users, next_id)).select("id", "seq", "name", "email")
