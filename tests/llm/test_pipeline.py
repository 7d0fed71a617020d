"""The corpus pipeline on invented documents: every stage's decision takes effect, clean documents stay."""

import random

import pytest

import corpus_pipeline

SYLLABLES = {"xa": ["ba", "lo", "mi", "ru", "te", "na"], "xb": ["sch", "or", "wen", "pf", "ul", "gd"]}


def prose(rnd, lang, words):
    return " ".join("".join(rnd.choice(SYLLABLES[lang]) for _ in range(rnd.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def documents():
    """Two invented languages, exact and near copies, an invented secret, texts without letters and odd rows."""
    rnd = random.Random(8)
    rows = [(i, prose(rnd, "xa" if i % 3 else "xb", rnd.randint(60, 200)), "xa" if i % 3 else "xb", f"s{i % 4}") for i in range(200)]
    near = rows[5][1].split()
    near[20] = "other"
    rows += [(300, rows[5][1], "xa", "s1"), (301, " ".join(near), "xa", None), (302, rows[7][1] + ' password = "madeUpForThisTest123"', "xa", "s1")]
    rows += [(400, None, "xa", "s1"), (401, "", None, "s1"), (402, "12 34 -- 56", "xa", "s2"), (403, prose(rnd, "xb", 20_000), None, "s3")]
    return [(*r, len(r[1] or "")) for r in rows]


def test_every_stage_takes_effect(spark, documents, tmp_path):
    docs = spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = docs.collect()
        assert docs.columns == before or name == "token ids"
    clean = {i for i in range(200)}
    assert {r.doc_id for r in kept["language"]} == clean | {300, 301, 302, 403}
    assert clean - {7} <= {r.doc_id for r in kept["near duplicates"]} and {300, 301} & {r.doc_id for r in kept["near duplicates"]} == set()
    assert len(kept["secrets"]) == len(kept["near duplicates"])
    assert not any("madeUpForThisTest123" in r.text for r in kept["secrets"])
    assert len(kept["token ids"]) == len(kept["mix"]) and all(r.n_tokens == len(r.ids) > 0 for r in kept["token ids"])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
