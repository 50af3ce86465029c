"""The corpus jobs on small tables made up for these tests, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from faultlens.llm import chat_format, components, decontamination, mixing, near_duplicates, personal_data, quality_rules, sharding, token_counts, warc

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("ten", "sor", "vil", "dan", "mek", "fos", "gar")]
DOCUMENT = "doc_id long, text string, lang string, source string, n_words int, shard int"


def prose(seed: int, size: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def documents(spark):
    near = prose(1).split()
    near[60] = "other"
    texts = [prose(1), prose(1), " ".join(near), prose(2), prose(3), None, "", "one two", prose(4, 5000), "é#" * 30]
    rows = [(i, t, None if i == 3 else "en", "web1" if i % 2 else None, 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, prose(9), None, None, None, None)], DOCUMENT)


def test_near_duplicates_form_groups(documents):
    got = {r["id"]: r["component"] for r in near_duplicates.near_duplicates(documents).collect()}
    assert got == {i: 0 if i < 3 else i for i in range(10)}
    assert sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in near_duplicates.first_of_each_group(documents).collect()) == [-1, 0, *range(3, 10)]


def brute_force_groups(texts: dict[int, str], width: int, percent: int) -> dict[int, int]:
    """The smallest id reachable from each id, by comparing all pairs."""
    sets = {i: {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} for i, w in ((i, t.split()) for i, t in texts.items())}
    group = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_groups_of_borderline_copies_equal_brute_force(spark):
    random_, base, texts = random.Random(11), prose(30, 150).split(), {}
    for i in range(150):  # copies with up to eight words changed, from a few places so that some changes agree
        copy = list(base)
        for at in random_.sample(range(5, 145, 10), random_.randint(1, 8)):
            copy[at] = random_.choice(("red", "blue"))
        texts[i] = " ".join(copy)
    texts |= {i: " ".join(base[:60]) + " " + prose(i, 90) for i in range(150, 180)}  # these share a passage only
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=3, percent=85)
    want = brute_force_groups(texts, 3, 85)
    assert 30 < len(set(want.values())) < 170
    assert {r["id"]: r["component"] for r in found.collect()} == want


def test_documents_of_one_template_stay_apart(spark):
    """Texts that are 88 % template aren't compared with each other; a copy among them is still found."""
    template, texts = prose(60, 440), {i: f"{{}} {prose(200 + i, 60)}" for i in range(60)}
    texts = {i: text.format(template) for i, text in texts.items()}
    texts |= {60: texts[7] + " end", 61: " ".join(texts[9].split()[:-40])}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["id"]: r["component"] for r in near_duplicates.near_duplicates(table, width=3, percent=85).collect()}
    assert got == brute_force_groups(texts, 3, 85)
    assert got[60] == 7 and len(set(got.values())) > 50
    words = {i: t.split() for i, t in texts.items() if i < 60}
    sets = {i: {" ".join(w[k : k + 3]) for k in range(len(w) - 2)} for i, w in words.items()}
    rows = spark.createDataFrame([(i, key) for i, keys in sets.items() for key in keys], "id long, key string")
    sizes = spark.createDataFrame([(i, len(keys)) for i, keys in sets.items()], "id long, n_shingles long")
    posted = near_duplicates._shingle_postings(rows, sizes, 85)
    assert posted.where("own = partner").count() == 0


def test_half_similar_pairs_are_linked(spark):
    texts = {}
    for i in range(0, 80, 2):
        base = prose(100 + i, 60).split()
        texts[i], texts[i + 1] = " ".join(base), " ".join("new" if at % 10 == 5 else word for at, word in enumerate(base))
    want = brute_force_groups(texts, 3, 50)
    assert len(set(want.values())) == 40
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=3, percent=50)
    assert {r["id"]: r["component"] for r in found.collect()} == want


def test_near_duplicates_broadcast_no_table(documents, spark):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast fails
    try:
        assert near_duplicates.first_of_each_group(documents).count() == 9
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_no_plan_of_near_duplicates_reads_many_tables(documents, monkeypatch):
    """All scans of a plan start at once and take memory in the driver."""
    scans = []

    def counted(table, name, store=near_duplicates.stored):
        scans.append((table._jdf.queryExecution().optimizedPlan().collectLeaves().size(), name))
        return store(table, name)

    monkeypatch.setattr(near_duplicates, "stored", counted)
    monkeypatch.setattr(components, "stored", counted)
    counted(near_duplicates.first_of_each_group(documents), "kept")
    assert max(scans)[0] <= 6, sorted(scans)[-3:]


def test_only_narrow_misses_are_compared_with_deputies(spark):
    linked = [(i, 0, 90, 100) for i in range(1, 501)]
    near = spark.createDataFrame([*linked, (1001, 0, 70, 100), (1002, 0, 59, 100)], "a long, b long, shared int, either int")
    parts = spark.createDataFrame([(i, 0) for i in range(501)], "node long, component long")
    postings = spark.createDataFrame([(i, 0, i) for i in range(501)], "id long, rank int, weight long")
    pairs = near_duplicates._deputy_pairs(near, parts, postings, 80).collect()
    assert {r["a"] for r in pairs} == {1001} and 0 < len(pairs) <= 16


def test_different_texts_with_one_id_stay(spark):
    rows = [(1, prose(41)), (1, prose(42)), (1, prose(42)), (2, prose(42) + " end"), (3, None), (3, prose(43))]
    kept = near_duplicates.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in kept) == sorted([(1, prose(41)), (1, prose(42)), (3, ""), (3, prose(43))])


def test_token_counts_equal_the_tokenizer(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [(1, "it's ² \x1c x<|endoftext|>y\n\n  z 😀"), (2, None), (None, "a  b")]
    table = documents.select("doc_id", "text").union(documents.sparkSession.createDataFrame(odd, "doc_id long, text string"))
    want = sorted(len(tokenizer.encode(r["text"] or "").ids) for r in table.collect())
    assert sorted(r["n_tokens"] for r in token_counts.count_tokens(table, path).collect()) == want


def test_quality_keeps_prose_and_own_columns(documents):
    kept = quality_rules.good_documents(documents)
    assert kept.columns == documents.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {0, 1, 2, 3, 4} <= ids and not ids & {5, 6, 7, 9}


def test_shards_balance_bytes_and_keep_copies_together(documents):
    rows = sharding.shard_table(documents, 3).collect()
    place = {r["doc_id"]: r["shard"] for r in rows}
    assert len(rows) == 12 and place[0] == place[1] and place[5] == place[6]
    for shard in set(place.values()):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    parts = sharding.karmarkar_karp([8, 7, 6, 5, 4], 2)
    assert abs(sum(s if p else -s for s, p in zip([8, 7, 6, 5, 4], parts))) <= 2


def test_rows_without_ids_get_slots_without_gaps(spark):
    table = spark.createDataFrame([(None if i % 3 else 7, prose(i, 5)) for i in range(200)], "doc_id long, text string")
    rows = sharding.shard_table(table, 2).collect()
    for shard in (0, 1):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and slots
    assert len(rows) == 200


def test_leaks_are_found_with_edits(spark):
    item = prose(20, 40)
    edited = item.upper().split()
    edited[10:12] = ["NEW"]
    table = spark.createDataFrame([(1, f"{prose(21)} {item} {prose(22)}"), (2, f"{prose(23)} {' '.join(edited)}"), (3, prose(24)), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, "too short"), (7, None)], "item_id long, text string")
    found = decontamination.with_leaks(table, items, ["doc_id"]).collect()
    assert {r["row"]["doc_id"]: [(x["item"], x["edits"]) for x in r["leaks"]] for r in found} == {1: [(5, 0)], 2: [(5, 2)], 3: [], 4: []}


def test_short_and_unspaced_items_leak(spark):
    made = random.Random(3)  # sentences of random characters, made up for this test
    chinese, thai = ("".join(chr(made.randint(*span)) for _ in range(24)) for span in ((0x4E00, 0x9FFF), (0x0E01, 0x0E2E)))
    changed = chinese[:11] + "，" + chinese[12:]
    texts = [f"{prose(31)} Red, blue GREEN? {prose(32)}", f"序文{changed}。結", f"ก{thai}ข", f"{prose(33)} red green blue"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "red blue green"), (2, chinese), (3, thai), (4, "?")], "item_id long, text string")
    found = decontamination.with_leaks(table, items, ["doc_id"]).collect()
    assert {r["row"]["doc_id"]: [(x["item"], x["edits"]) for x in r["leaks"]] for r in found} == {0: [(1, 0)], 1: [(2, 1)], 2: [(3, 0)], 3: []}


def test_all_short_items_are_found_at_the_edit_limit():
    made = random.Random(4)
    items = [made.choices(WORDS, k=n) for n in range(5, 15) for _ in range(40)]
    texts = []
    for item in items:
        edited = list(item)
        for at in made.sample(range(len(item)), len(item) // 5):
            edited[at] = "changed"
        texts.append(f"{prose(len(texts), 30)} {' '.join(edited)} {prose(len(texts), 20)}".encode())
    found = decontamination._Items(list(range(len(items))), [" ".join(item).encode() for item in items]).search(texts)
    assert all(i in dict(leaks) for i, leaks in enumerate(found))


def test_mix_gives_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 10), ("a", "x", "2", 1000), ("b", "x", "3", 1000)], "domain string, language string, source string, tokens long")
    shares = {r["source"]: r["share"] for r in mixing.leaf_budgets(leaves, 400, {}, 1).collect()}
    assert shares == pytest.approx({"1": 10, "2": 190, "3": 200})


def test_mix_reaches_its_budget(documents):
    rows = mixing.mix_documents(documents, mixing.mix_levels(), 1.0, epochs=1)
    assert rows.count() == documents.count()


def test_scarce_languages_are_repeated_in_the_corpus(spark):
    rows = [(i, prose(i), "de" if i % 10 == 0 else "en", "web1") for i in range(200)]
    mixed = corpus_pipeline.balance_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "")
    languages = [r["lang"] for r in mixed.collect()]
    assert languages.count("de") > 0.4 * len(languages)


def test_exact_personal_data_and_redaction():
    text = "write x_1@mail.example.org or +1 (017) 555-7713 from 10.0.0.256 and 10.0.0.1"  # made-up contacts
    spans = personal_data.exact_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [("email", "x_1@mail.example.org"), ("ip", "10.0.0.1"), ("phone", "+1 (017) 555-7713")]
    assert personal_data.redact(text, ",".join(f"{k}:{a}:{b}" for k, a, b in spans)) == "write [email] or [phone] from 10.0.0.256 and [ip]"


def test_common_personal_data_without_exact_format_is_found(spark):
    made = random.Random(8)  # all contacts, keys and numbers below are made up
    forms = {
        "phone": lambda: f"({made.randint(201, 989)}) 555-{made.randint(1000, 9999)}",
        "mobile": lambda: f"0{made.randint(150, 179)} {made.randint(1000000, 9999999)}",
        "address": lambda: f"{made.choice(WORDS)}.{made.choice(WORDS)} (at) {made.choice(WORDS)} (dot) org",
        "key": lambda: "".join(made.choices("ABCDEFGHKLMNPabcdefghkmnp23456789", k=40)),
        "access key": lambda: "AKIA" + "".join(made.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=15)) + "7",
        "date": lambda: f"{made.randint(1960, 2030)}-{made.randint(10, 12)}-{made.randint(10, 28)}",
        "name": lambda: f"{made.choice(WORDS)}-{made.choice(WORDS)}-{made.choice(WORDS)}-{made.randint(1, 2030)}",
    }
    rows = [(f"{form} {i}", f"{prose(i, 9)} {make()} {prose(i + 1, 9)}") for form, make in forms.items() for i in range(100)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id string, text string")).where("spans != ''").collect()
    counts = {form: sum(r["doc_id"].startswith(form) for r in found) for form in forms}
    assert all(counts[form] >= 95 for form in ("phone", "mobile", "address", "key", "access key")), counts
    assert counts["date"] + counts["name"] <= 5


def test_long_texts_full_of_numbers_teach_a_bounded_number_of_examples(spark):
    made = random.Random(2)  # made-up order numbers
    text = " ".join(f"order {made.randint(10**7, 10**12)}" for _ in range(60_000))
    built = len(personal_data._built_examples())
    assert built < personal_data.learning_examples(spark.createDataFrame([(text,)], "text string")).count() < 2.2 * built < 30_000


def test_snapshots_of_a_chat_collapse(spark):
    turns = [("user", "hi"), ("bot", "hello <|im_end|>"), ("user", None)]  # made-up chat
    rows = [(c, i, *turns[i]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for i in range(n)] + [(3, 0, "user", "hi"), (None, 0, "user", "x")]
    got = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(r["conv_id"], r["n_turns"], r["n_logs"]) for r in got] == [(3, 3, 2)]
    assert got[0]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot\nhello < |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"


def test_web_archive_round_trip(spark):
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "a\r\n\r\nb", 5: ""}
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in html.items()], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.archive_round_trip(pages).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: None, 5: 2}
    assert bytes(got[4]["payload"]) == b"a\r\n\r\nb"
    assert got[3]["payload_digest"] == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()


def test_empty_tables(documents, spark):
    none = documents.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert quality_rules.good_documents(none).count() == 0
    assert sharding.shard_table(none, 3).count() == 0
    assert mixing.mix_documents(none, mixing.mix_levels(), 0.5).count() == 0
