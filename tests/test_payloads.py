"""Create-request bodies: size limit, strict JSON and the name/email rules."""

from __future__ import annotations

import pytest

from faultlens.operators import payloads as pa
from faultlens.operators.users import users_created_from_payloads
from faultlens.sources.tables import USER_PAYLOADS_SCHEMA


def outcome_of(spark, body):
    df = spark.createDataFrame([(1, body)], USER_PAYLOADS_SCHEMA)
    r = pa.payload_outcomes(df).collect()[0]
    return r.outcome, r.name, r.email


@pytest.mark.parametrize(
    "body, expected",
    [
        ('{"name": "Ann", "email": "ann@x.io"}', ("created", "Ann", "ann@x.io")),
        ('  {"email":"ann@x.io","name":"Ann","id":9,"role":"admin"}\n', ("created", "Ann", "ann@x.io")),
        ('{"name": "A", "name": "B", "email": "b@x.io"}', ("created", "B", "b@x.io")),
        ('{"name": "\\u0041nn", "email": "ann@x.io"}', ("created", "Ann", "ann@x.io")),
        ('{"name": ["x"], "email": "a@x.io"}', ("created", '["x"]', "a@x.io")),
        ('{"name": {"first": "A"}, "email": "a@x.io"}', ("created", '{"first":"A"}', "a@x.io")),
        ('{"name": 12, "email": "a@x.io"}', ("created", "12", "a@x.io")),
        ('{"name": 0, "email": "a@x.io"}', ("name_required", None, None)),
        ('{"name": false, "email": "a@x.io"}', ("name_required", None, None)),
        ('{"name": null, "email": "a@x.io"}', ("name_required", None, None)),
        ('{"name": "", "email": "a@x.io"}', ("name_required", None, None)),
        ('{"name": " ", "email": "a@x.io"}', ("created", " ", "a@x.io")),
        ('{"name": "A"}', ("email_required", None, None)),
        ('{"name": "A", "email": 0}', ("email_required", None, None)),
        ('{"name": "A", "email": ["a@x.io"]}', ("invalid_email", None, None)),
        ('{"name": "A", "email": "a@x"}', ("invalid_email", None, None)),
        ('{"name": "A", "email": "a@x.io"} trailing', ("malformed", None, None)),
        ('{"name": "A", "email": "a@x.io",}', ("malformed", None, None)),
        ("{'name': 'A'}", ("malformed", None, None)),
        ("{bad", ("malformed", None, None)),
        ('"just text"', ("malformed", None, None)),
        ("42", ("malformed", None, None)),
        ("null", ("malformed", None, None)),
        ("NaN", ("malformed", None, None)),
        ('[{"name": "A", "email": "a@x.io"}]', ("name_required", None, None)),
        ("", ("name_required", None, None)),
        (None, ("name_required", None, None)),
    ],
)
def test_outcomes(spark, body, expected):
    assert outcome_of(spark, body) == expected


def test_size_limit_counts_utf8_bytes(spark):
    head, tail = '{"name":"', '","email":"a@x.io"}'
    room = 1_048_576 - len(head) - len(tail)
    fits = head + "é" * (room // 2) + "x" * (room % 2) + tail
    assert len(fits.encode("utf-8")) == 1_048_576
    over = head + "é" * (room // 2 + 1) + tail
    assert len(over.encode("utf-8")) > 1_048_576
    assert len(over) < 1_048_576  # over the limit in bytes, not in characters
    assert outcome_of(spark, fits)[0] == "created"
    assert outcome_of(spark, over) == ("too_large", None, None)


def test_parsed_kinds(spark):
    df = spark.createDataFrame(
        [(1, '{"name": 1.50, "email": true}'), (2, "[1]"), (3, "{bad"), (4, "")], USER_PAYLOADS_SCHEMA
    )
    rows = {r.seq: r for r in pa.parsed_payloads(df).collect()}
    assert (rows[1].name_kind, rows[1].name_value, rows[1].email_kind, rows[1].email_value) == ("number", "1.50", "boolean", "true")
    assert (rows[2].malformed, rows[2].name_kind) == (False, "missing")
    assert (rows[3].malformed, rows[3].name_kind) == (True, None)
    assert (rows[4].malformed, rows[4].name_kind) == (False, "missing")


def test_duplicate_bodies_count_sends_and_created_users(spark):
    ok = '{"name": "Ann", "email": "ann@x.io"}'
    bad = "{bad"
    rows = [(1, ok), (2, bad), (3, ok), (4, None), (5, None), (6, bad), (7, ok), (8, '{"name": "Bo", "email": "b@x.io"}')]
    df = spark.createDataFrame(rows, USER_PAYLOADS_SCHEMA)
    got = {
        (r.send_count, r.created_users, r.first_seq, r.last_seq, r.body_bytes)
        for r in pa.payload_duplicate_bodies(pa.payload_outcomes(df, keep_body=True)).collect()
    }
    assert got == {(3, 3, 1, 7, len(ok)), (2, 0, 2, 6, len(bad))}


def test_deep_and_odd_bodies_get_one_row_each():
    """Made-up bodies: nesting beyond any parser's stack, and half of a surrogate pair."""
    from faultlens.functions.payload_json import inspect_body

    for depth in (600, 20_000, 200_000):
        nested = "[" * depth + "]" * depth
        assert inspect_body('{"name":' + nested + "}")[:4] == (False, "array", None, nested)
        assert inspect_body('{"other":' + nested + ',"name":"a"}')[:3] == (False, "string", "a")
        assert inspect_body(nested[:-1])[0] is True
    assert inspect_body('{"name":"\\ud800"}')[2] == "�"


def test_summary_and_new_users(spark):
    good = '{"name": "Ann", "email": "ann@x.org"}'
    bodies = [(1, good), (2, "{bad"), (4, None), (9, '{"name": "é", "email": "e@x.org"}'), (7, good)]
    outcomes = pa.payload_outcomes(spark.createDataFrame(bodies, USER_PAYLOADS_SCHEMA), keep_bytes=True)
    summary = {r["outcome"]: (r["payload_count"], r["total_bytes"]) for r in pa.payload_outcome_summary(outcomes).collect()}
    assert summary["created"] == (3, 2 * len(good) + len(bodies[3][1].encode()))
    assert sum(n for n, _ in summary.values()) == 5
    users = spark.createDataFrame([(3, "Bo", "b@x.org"), (8, "Cy", "c@x.org")], "id long, name string, email string")
    created = users_created_from_payloads(outcomes, users).orderBy("id").collect()
    assert [(r["id"], r["seq"], r["name"]) for r in created] == [(9, 1, "Ann"), (10, 7, "Ann"), (11, 9, "é")]
