"""Secret scans against plain regular expressions; all secrets here are made up for the test."""

import random
import re
import time

from tillbook.llm.secret_scan import RULES, Rule, find_secrets, mandatory_strings

PARTS = ["password = 'madeUp123456'", "API_KEY: ABCDEFGH99", "apikey=short", "AKIA" + "MADEUP0123456789", "akia", "0123456789abcdef" * 3, "é token : abcdefghij", "ghp_" + "A1" * 20,
         "eyJmadeup000.eyJmadeup000.madeup000", "-----BEGIN PRIVATE KEY-----\nMADEUP==\n-----END PRIVATE KEY-----", "plain words", "ſecret=12345678"]


def test_mandatory_strings_come_from_the_patterns():
    found = {r.kind: mandatory_strings(r.pattern) for r in RULES}
    assert found["assign"] == ["api_key", "apikey", "passwd", "password", "secret", "token"]
    assert found["access"] == ["akia"] and found["hex"] == []
    assert found["code_host_token"] == ["gho_", "ghp_", "ghr_", "ghs_", "ghu_"]
    assert mandatory_strings("a?b?c?") == [] and mandatory_strings("(abc|de)x") == ["abcx", "dex"] and mandatory_strings("x*(?:abcd)?") == []


def test_index_loses_no_match(spark):
    rnd = random.Random(3)
    texts = [None, "", "x", *PARTS, *(" ".join(rnd.choices(PARTS, k=rnd.randint(1, 6))) for _ in range(200))]
    texts += texts[-3:]
    rules = (*RULES, Rule("word", r"(?:pla[ij]n|abc?)\s"))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int").repartition(4)
    for row in find_secrets(docs, rules).collect():
        plain = [(m.start(), n, m.end()) for n, r in enumerate(rules) for m in re.finditer(r.pattern, texts[row.doc_id] or "") if len(m[r.group]) >= r.least]
        assert [tuple(s) for s in row.spans] == [(rules[n].kind, a, b) for a, n, b in sorted(plain)]


def test_very_long_runs_take_little_time():
    run = "eyJ" + "A" * 10 + "eyJ" * 300_000
    began = time.time()
    for rule in RULES:
        rule.spans(run)
    assert time.time() - began < 5


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
