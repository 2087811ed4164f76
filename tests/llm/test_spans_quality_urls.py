"""Rules on single texts: personal data, secrets, quality and URLs.

All addresses, numbers, keys and texts are made up for these tests.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from corvid.llm import pii, quality, secrets, urls
from corvid.llm.pii import mask_personal_data, personal_data
from corvid.llm.spans import running


def test_personal_data_and_masks(documents):
    texts = {
        1: "Write to a.b@mail.example.com_c@x.org, 10.0.0.255 or 10.0.0.256.",
        2: "é card 4111 1111 1111 1111 and 4111 1111 1111 1112, call +1 (212) 555-0100.",
        3: "IBAN DE89 3704 0044 0532 0130 00 but not DE88 3704 0044 0532 0130 00",
        4: "phone (212) 555-0100; " + "crates of apples, " * 3 + "lot (212) 555-0101", 5: None, 6: "", 7: "1" * 60_000 + "a" * 60_000 + "@",
    }
    docs = documents(list(texts.items()) + [(1, texts[1]), (None, "x@y.zz")]).selectExpr(
        "*", "1 as certain", "2 as row", "3 as email", "4 as _text")
    rows = pii.personal_data(docs).collect()
    assert len(rows) == 9
    got = {r["doc_id"]: [(s["kind"], s["match"]) for s in r["certain"] + r["possible"]] for r in rows}
    assert got[1] == [("email", "a.b@mail.example.com"), ("email", "_c@x.org"), ("ip", "10.0.0.255")]
    assert got[2] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert got[3] == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert got[4] == [("local_phone", "(212) 555-0100")]
    assert got[5] == got[6] == got[7] == []
    for r in rows:
        assert all(texts.get(r["doc_id"], "x@y.zz")[s["start"]:s["end"]] == s["match"] for s in r["certain"])
    masked = pii.mask_personal_data(docs.drop("_text"))
    assert masked.columns == docs.drop("_text").columns
    out = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert out[2] == "é card <card> and 4111 1111 1111 1112, call <phone>."
    assert out[5] is None and out[6] == "" and out[7] == texts[7]
    assert pii.personal_data(docs.limit(0)).count() == 0


def test_accounts_and_cards_end_where_their_length_says(documents):
    iban = "DE89 3704 0044 0532 0130 00"
    texts = {f"{iban} Please pay": iban, f"{iban} 12.05.2024": iban, f"{iban} 7 {iban}": iban,
             "NO9386011117947 A": "NO9386011117947", "GB82 WEST 1234 5698 7654 32 BY 5 May": "GB82 WEST 1234 5698 7654 32",
             "amex 378282246310005 1/27": "378282246310005", "card 30569309025904 12/27": "30569309025904",
             "visa 4222222222222 12/27": "4222222222222", "card 4111 1111 1111 1111 12/27": "4111 1111 1111 1111"}
    rows = pii.personal_data(documents(list(texts))).collect()
    for r in rows:
        found = r["certain"] + r["possible"]
        assert texts[r["text"]] in [s["match"] for s in found], r
        assert all(r["text"][s["start"]:s["end"]] == s["match"] for s in found)
    masked = {r["text"] for r in pii.mask_personal_data(documents(list(texts)[:3])).collect()}
    assert masked == {"<iban> Please pay", "<iban> 12.05.2024", "<iban> 7 <iban>"}


def test_what_stands_before_a_number_decides_too(documents):
    """The numbers are made up for the test."""
    ssn, amex, iban = "123-45-6789", "378282246310005", "DE89370400440532013000"
    texts = {f"ssn {ssn}": ssn, f"ssn .{ssn}": ssn, f"ssn 7{ssn}": None, f"ssn -{ssn}": None, "ssn 000-12-3456": None,
             "ssn 666-12-3456": None, "ssn 912-34-5678": None, f"amex .{amex}": amex, f"amex -{amex}": None,
             f"iban -{iban}": iban, f"iban x{iban}": None, "call (212-555-0100": "(212-555-0100",
             "call .212-555-0100": None, "call 5212-555-0100": None, "x10.0.0.255": "10.0.0.255"}
    for r in pii.personal_data(documents(list(texts))).collect():
        assert [s["match"] for s in r["certain"] + r["possible"]] == [m for m in [texts[r["text"]]] if m], r


def test_ledger_scans_only_what_is_new(documents):
    key = "AKIA" + "Z" * 16
    first = documents([(1, f"é {key}"), (2, f"é {key}"), (3, "api_key: 'abcdefgh1'; token=short"), (4, None)])
    ledger = secrets.scan_unseen(first).cache()
    assert ledger.count() == 3
    later = first.unionByName(documents([(5, "a" * 40), (6, f"é {key}")])).withColumns({"blob": F.lit(0), "found": F.lit(1)})
    new = secrets.scan_unseen(later, ledger)
    assert new.count() == 1
    changed = tuple(secrets.Rule("hex", "[0-9a-f]{39,}+") if r.kind == "hex" else r for r in secrets.RULES)
    again = secrets.scan_unseen(later, ledger.unionByName(new), rules=changed)
    assert {tuple(r["scanned"]) for r in again.collect()} == {(secrets.rule_version(changed[2]),)} and again.count() == 4
    rows = secrets.secrets_by_path(later, ledger.unionByName(new)).collect()
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in rows}
    assert found == {1: [("access", 2, 22)], 2: [("access", 2, 22)], 3: [("assign", 0, 19)], 4: [],
                     5: [("hex", 0, 40)], 6: [("access", 2, 22)]}


def slow_measures(text):
    words = (text or "").split()
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, seen, again = Counter(runs), set(), 0
    for line in (text or "").split("\n"):
        if line.split():
            again += line in seen
            seen.add(line)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(covered)


def test_measures_match_brute_force(documents, prose):
    texts = [prose(1, 300, 4), prose(2, 50), "a b c d e f\nx\n\nx\n a b c d e a b c d e", None, "", " \n", "é|" * 9,
             "one\x0btwo", "w " * 20_000, "a b c d"]
    docs = documents(texts).selectExpr("*", "1 as n_words", "2 as words", "3 as n")
    got = {r["doc_id"]: tuple(r[c] for c in quality.MEASURES[:5]) for r in quality.measure(docs).collect()}
    assert got == {i: slow_measures(t) for i, t in enumerate(texts)}


def test_learned_rules_find_bad_texts(documents, prose):
    good = [(i, prose(i, 60)) for i in range(120)]
    bad = [(i, " ".join(w + "***" for w in prose(i, 60).split())) for i in range(120, 170)]
    stats = quality.measure(documents(good + bad)).cache()
    rules = quality.learn_rules(stats, F.col("doc_id") >= 120, "doc_id")
    chosen = stats.select("doc_id", quality.first_rule(rules).alias("rule")).collect()
    assert rules and all((r["rule"] is not None) == (r["doc_id"] >= 120) for r in chosen)
    assert quality.learn_rules(stats, F.lit(None).cast("boolean"), "doc_id") == []


@pytest.fixture(scope="module")
def pages(spark):
    links = ["HTTP://A.Org/x?y", "http://b.example.org/es/1", "http://example.org/en/12", "https://notorg/x", "a.org/x", None,
             "x://org", "http://q.com/de/", "http://q.com/fr/", "http://q.net/de/5://z", "http://q.net/fr/5"]
    return spark.createDataFrame(list(enumerate(links)) + [(3, links[3])], "page_id long, url string")


def test_longest_rule_wins_and_the_model_judges_the_rest(pages):
    rules = (urls.UrlRule("allow", "org"), urls.UrlRule("block", "example.org", "/es/"), urls.UrlRule("block", "com", "/de/"),
             urls.UrlRule("allow", "com", "/fr/"))
    rows = urls.judge_urls(pages.withColumn("host", F.lit("clash")), rules).collect()
    got = {r["id"]: r for r in rows}
    assert len(rows) == 12 and {r["verdict"] for r in rows} <= {"allow", "block"}
    assert [got[i]["rule"] for i in range(11)] == [
        "org/", "example.org/es/", "org/", None, None, None, None, "com/de/", "com/fr/", None, None]
    assert (got[0]["host"], got[0]["path"]) == ("a.org", "/x") and (got[4]["host"], got[5]["path"]) == ("", "")
    assert got[9]["p_block"] > got[10]["p_block"]
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_running_totals_of_any_length(spark):
    rows = spark.createDataFrame([([(7 * i) % 11 for i in range(n)],) for n in (0, 1, 7, 8, 9, 64, 65, 300)], "v array<int>")
    for name, add, slow in (("sum", lambda a, b: a + b, None), ("max", F.greatest, max)):
        for r in rows.select("v", running(F.col("v"), add, 8).alias("t")).collect():
            assert r["t"] == list(accumulate(r["v"], slow)), name


def test_long_texts_with_very_many_matches(documents):
    """A made-up log; its places follow from the lengths of the lines."""
    lines = [f"é 10.0.{i % 250}.7 user{i}@example.com tel 212 555 0100 card 4111 1111 1111 1111\n" for i in range(20_000)]
    found = personal_data(documents(["".join(lines)])).first()
    text = "".join(lines)
    assert len(found["certain"]) == 3 * len(lines) and len(found["possible"]) == len(lines)
    assert all(text[s["start"]:s["end"]] == s["match"] for s in found["certain"] + found["possible"])
    masked = mask_personal_data(documents([text])).first()["text"]
    assert masked == "é <ip> <email> tel <local_phone> card <card>\n" * len(lines)


def test_a_new_version_of_a_rule_searches_again(documents):
    """Keys are made up."""
    docs = documents(["token=abcdefgh", "token=abcdefghijkl"])
    old = (secrets.RULES[0],)
    ledger = secrets.scan_unseen(docs, None, rules=old).checkpoint()
    assert secrets.scan_unseen(docs, ledger, rules=old).count() == 0
    new = (replace(old[0], keep=lambda m: F.length(m) >= 18, version=2),)
    ledger = ledger.unionByName(secrets.scan_unseen(docs, ledger, rules=new)).checkpoint()
    assert sorted(len(r["secrets"]) for r in secrets.secrets_by_path(docs, ledger, rules=new).collect()) == [0, 1]
