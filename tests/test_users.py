"""User-service rules on small hand-built request logs."""

from __future__ import annotations

import pytest

from faultlens.operators import snapshots as sn
from faultlens.operators import users as us
from faultlens.sources.tables import USER_CHANGES_SCHEMA, USERS_SCHEMA



def users_of(spark, rows):
    return spark.createDataFrame(rows, USERS_SCHEMA)


def changes_of(spark, rows):
    return spark.createDataFrame(rows, USER_CHANGES_SCHEMA)


@pytest.mark.parametrize(
    "raw, target",
    [
        ("5abc", 5), ("5.9", 5), (" 2", 2), ("+3", 3), ("-1", -1), ("007", 7), ("1e3", 1),
        ("0x10", 0), ("abc", None), ("", None), (None, None), (" ﻿9", 9),
        ("99999999999999999999999", None), ("9223372036854775807", 9223372036854775807),
    ],
)
def test_request_ids(spark, raw, target):
    out = us.normalized_request_ids(changes_of(spark, [(1, "get", None, None, raw)])).collect()
    assert out[0].target_id == target


@pytest.mark.parametrize(
    "email, valid",
    [
        ("a@b.c", True), ("a\u0085b@c.d", True), ("a@b..c", True), ("a@...", True),
        ("a@.c", False), ("a@b.", False), ("a@@b.c", False), ("a@b.c\n", False), ("", False),
        (" a@b.c", False), ("a@b .c", False), ("a﻿@b.c", False), ("ab.c", False), ("@b.c", False),
    ],
)
def test_email_rule(spark, email, valid):
    out = us.create_email_validity(changes_of(spark, [(1, "create", "n", email, None)])).collect()
    assert [(r.email, r.valid) for r in out] == ([(email, valid)] if email is not None else [])


def test_ordered_changes(spark):
    users = users_of(spark, [(1, "Ann", "ann@x.io"), (3, "Bo", "bo@x.io")])
    changes = changes_of(spark, [
        (1, "get", None, None, "1"),
        (2, "delete", None, None, "1"),
        (3, "get", None, None, " 1"),
        (4, "delete", None, None, "1"),
        (5, "create", " ", "c@x.io", None),       # a single space is a present name
        (6, "get", None, None, "4"),
        (7, "create", "", "d@x.io", None),
        (8, "create", "Dee", None, None),
        (9, "create", "Dee", "bad", None),
        (10, "delete", None, None, "4"),
        (11, "create", "Eve", "e@x.io", None),
        (12, "get", None, None, "4abc"),
        (13, "get", None, None, "5"),
    ])
    out = {r.seq: (r.outcome, r.user_id) for r in us.user_change_outcomes(users, changes).collect()}
    assert out == {
        1: ("found", 1), 2: ("deleted", 1), 3: ("not_found", None), 4: ("not_found", None),
        5: ("created", 4), 6: ("found", 4), 7: ("name_required", None), 8: ("email_required", None),
        9: ("invalid_email", None), 10: ("deleted", 4), 11: ("created", 5), 12: ("not_found", None),
        13: ("found", 5),
    }
    snapshot = sorted(tuple(r) for r in us.user_snapshot_after_changes(users, changes).collect())
    assert snapshot == [(3, "Bo", "bo@x.io"), (5, "Eve", "e@x.io")]
    counter = us.next_user_id_after_changes(users, changes).collect()[0]
    # Deleting the newest user never lets its id come back.
    assert (counter.start_id, counter.created_count, counter.next_id) == (4, 2, 6)


def test_get_before_create_does_not_find_the_future_user(spark):
    users = users_of(spark, [(1, "Ann", "ann@x.io")])
    changes = changes_of(spark, [(1, "get", None, None, "2"), (2, "create", "Bo", "bo@x.io", None), (3, "get", None, None, "2")])
    out = {r.seq: r.outcome for r in us.user_change_outcomes(users, changes).collect()}
    assert out == {1: "not_found", 2: "created", 3: "found"}


def test_next_id_parameter(spark):
    users = users_of(spark, [(1, "Ann", "ann@x.io")])
    changes = changes_of(spark, [(1, "create", "Bo", "bo@x.io", None)])
    assert [r.user_id for r in us.user_change_outcomes(users, changes, next_id=100).collect()] == [100]


def test_ids_stay_consecutive_across_numbering_buckets(spark):
    from faultlens.operators.numbering import consecutive_numbers

    df = spark.createDataFrame([(s,) for s in [3, 5, 17, 18, 40, 41, 99]], "seq bigint")
    got = [r.n for r in consecutive_numbers(df, "seq", "n", start=10, width=8).orderBy("seq").collect()]
    assert got == list(range(10, 17))


def test_resume_after_stop_matches_one_pass(spark, scratch):
    users = users_of(spark, [(i, f"u{i}", f"u{i}@x.io") for i in range(1, 6)])
    rows = []
    for seq in range(1, 41):
        if seq % 4 == 0:
            rows.append((seq, "delete", None, None, str(seq // 3)))
        elif seq % 4 == 1:
            rows.append((seq, "create", f"n{seq}", f"n{seq}@x.io", None))
        else:
            rows.append((seq, "get", None, None, str(seq % 9)))
    changes = changes_of(spark, rows)
    expected = sorted(tuple(r) for r in us.user_snapshot_after_changes(users, changes).collect())
    state = f"{scratch}/state"
    # The first run sees only the log so far and stops early; the next ones cut the rest differently.
    sn.apply_in_committed_ranges(users, changes.where("seq <= 25"), state, ranges=5, stop_after=2)
    assert sn.last_commit(spark, state)["last_seq"] == 10
    sn.apply_in_committed_ranges(users, changes.where("seq <= 25"), state, ranges=2)
    final = sn.apply_in_committed_ranges(users, changes, state, ranges=3)
    assert sorted(tuple(r) for r in final.collect()) == expected
    # Running again applies nothing twice.
    again = sn.apply_in_committed_ranges(users, changes, state, ranges=8)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_snapshot_only_jobs(spark):
    users = users_of(spark, [(1, "Ann", "ann@x.io"), (2, "Bo", "BO@x.io")])
    changes = changes_of(spark, [
        (1, "delete", None, None, "1"), (2, "delete", None, None, "01"), (3, "delete", None, None, "7"),
        (4, "get", None, None, "1"), (5, "get", None, None, None),
    ])
    deletes = {r.seq: r.outcome for r in us.snapshot_delete_outcomes(users, changes).collect()}
    assert deletes == {1: "deleted", 2: "not_found", 3: "not_found"}
    gets = {r.seq: (r.outcome, r.name) for r in us.snapshot_lookups(users, changes).collect()}
    assert gets == {4: ("found", "Ann"), 5: ("not_found", None)}


def test_duplicate_emails_ignore_case(spark):
    users = users_of(spark, [(1, "a", "X@Y.io"), (2, "b", "x@y.io"), (3, "c", "z@y.io")])
    out = [(r.email_key, r.user_count, r.user_ids) for r in us.duplicate_user_emails(users).collect()]
    assert out == [("x@y.io", 2, [1, 2])]


def test_sparse_ids_are_numbered_without_gaps(spark):
    from faultlens.operators.numbering import consecutive_numbers

    ids = [-(2**62), -5, 0, 3, 2**21, 2**41 + 7, 2**61, 2**62]
    rows = spark.createDataFrame([(i,) for i in reversed(ids)], "id long")
    got = consecutive_numbers(rows, "id", "n").orderBy("id").collect()
    assert [(r.id, r.n) for r in got] == list(zip(ids, range(1, 9)))


def test_outcomes_are_stored_with_the_snapshot_and_next_id(spark, data_dir, scratch):
    users, changes = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("users", "user_changes"))
    outcomes = sn.store_changes(users, changes, f"{scratch}/out")
    assert sorted(map(tuple, outcomes.collect()), key=lambda r: r[0]) == sorted(map(tuple, us.user_change_outcomes(users, changes).collect()), key=lambda r: r[0])
    stored = lambda name: sorted(map(tuple, spark.read.parquet(f"{scratch}/out/{name}").collect()))
    assert stored("users") == sorted(map(tuple, us.user_snapshot_after_changes(users, changes).collect()))
    assert stored("next_id") == [tuple(us.next_user_id_after_changes(users, changes).first())]


def test_a_range_rewrites_only_folders_of_changed_users(spark, scratch, monkeypatch):
    monkeypatch.setattr(sn, "IDS_A_FOLDER", 10)
    users = spark.createDataFrame([(i, f"n{i}", "a@b.c") for i in range(1, 31)], "id long, name string, email string")
    log = [(1, "delete", None, None, "5"), (2, "delete", None, None, "15"), (3, "create", "x", "x@y.z", None)]
    changes = spark.createDataFrame(log, "seq long, op string, name string, email string, raw_id string")
    sn.apply_in_committed_ranges(users, changes.where("seq = 1"), scratch)
    before = sn.load_list(spark, sn.last_commit(spark, scratch)["snapshot"])
    got = sn.apply_in_committed_ranges(users, changes, scratch, ranges=1)
    after = sn.load_list(spark, sn.last_commit(spark, scratch)["snapshot"])
    assert {k for k in after if after[k] != before.get(k)} == {"1", "3"}
    assert sorted(r["id"] for r in got.collect()) == [i for i in range(1, 32) if i not in (5, 15)]
