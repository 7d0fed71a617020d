"""Toxicity lexicon and language models on small invented texts."""

import random

from tillbook.llm.language import fit_language_models, predict_language
from tillbook.llm.toxicity import learn_lexicon


def test_lexicon_does_not_depend_on_how_the_texts_are_spread(spark):
    # Invented texts: "garden" stands in as many toxic as clean ones, "vile" in toxic ones only.
    rows = [(f"{'garden' if i % 10 < 2 else 'window'} {'vile' if i % 2 else 'kind'} n{i}", float(i % 2)) for i in range(100)]
    sample = spark.createDataFrame(rows, "text string, label double")
    spread = learn_lexicon(spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), sample.schema))
    assert set(spread) == {"vile"}
    assert spread == learn_lexicon(sample.coalesce(1))


def test_a_large_language_leaves_the_model_of_a_small_one_whole(spark):
    # Invented texts: random letters with over a million different sequences, each twice, and one short sentence.
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 251)]
    junk = "".join(random.Random(1).choices(letters, k=1_200_000))
    rows = [(1, junk, "large"), (2, junk, "large"), (3, "the small language has few words", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = fit_language_models(docs)
    assert models.languages == ["large", "small"]
    assert {r["doc_id"]: r["lang_pred"] for r in predict_language(docs, models).collect()} == {1: "large", 2: "large", 3: "small"}


def test_texts_of_a_rare_language_are_not_rejected(spark):
    # Invented texts: words over two alphabets, one of them in 40 of 20,000 texts, and one text in neither.
    rnd = random.Random(2)

    def text(letters):
        return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 6))) for _ in range(rnd.randint(1, 12)))

    rows = [(i, text("nopqrstu"), "rare") if i % 500 == 0 else (i, text("abcdefgh"), "common") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = fit_language_models(docs)
    more = spark.createDataFrame([(-1, "жшщ " * 50)], "doc_id long, text string")
    found = {r["doc_id"]: r["rejected"] for r in predict_language(docs.drop("lang").unionByName(more), models).collect()}
    assert found[-1]
    assert not any(found[i] for i in range(0, 20_000, 500))
    assert sum(found.values()) <= 40
