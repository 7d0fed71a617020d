"""Similarity joins against brute force over small invented texts and vectors."""

import random
import re

import numpy as np
import pytest

from tillbook.llm.components import connected_components
from tillbook.llm.embedding_links import NEAREST, _list_keys, _units, link_embeddings
from tillbook.llm.jaccard_join import one_of_each, similar_texts


def components(ids, links):
    """Smallest reachable id by plain relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def texts(seed):
    """Invented texts: unrelated ones, copies with a few words changed, a passage that many share, and odd rows."""
    rnd = random.Random(seed)

    def word():
        return "".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 5)))

    passage = " ".join(word() for _ in range(30))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rnd.randint(20, 120))]
        for _ in range(rnd.randint(1, 9)):
            own = list(base)
            for _ in range(rnd.randint(0, 4)):
                own[rnd.randrange(len(own))] = word()
            rows.append(" ".join(own))
    rows += [f"{passage} {' '.join(word() for _ in range(rnd.randint(5, 60)))}" for _ in range(40)]
    return [*rows, None, "", " \n ", "one", "ONE", "one two", "one  two", rows[0].upper(), "x " * 3000, "x " * 2999]


@pytest.mark.parametrize(("words", "percent", "region_size"), [(3, 90, 2000), (5, 80, 4), (2, 60, 2)])
def test_similar_texts_equal_brute_force(spark, words, percent, region_size):
    rows = [(i * 7 - 50, t, "other column") for i, t in enumerate(texts(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    sets = {i: shingles(t, words) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = components(sets, links)
    got = similar_texts(docs, words, percent, region_size=region_size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), label[i]) for i, s in sets.items()}
    assert len(got) == len(rows)


def test_texts_linked_with_different_pivots_still_link_with_each_other(spark):
    # Invented texts: 4, 3 and 2 are shortened copies of 1 that only lack words which many others have.
    words = [f"w{i}" for i in range(1000)]
    rows = [(i, " ".join(words[:n])) for i, n in [(1, 1000), (2, 810), (3, 860), (4, 910)]]
    rows += [(i, " ".join(words[810:] + [f"x{i}y{j}" for j in range(300)])) for i in range(11, 19)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r["component_id"] for r in similar_texts(docs, 1, 90, region_size=2).collect()}
    assert got == {i: 1 if i < 5 else i for i, _ in rows}


def test_similar_texts_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts(empty).count() == 0
    assert one_of_each(empty).count() == 0


def test_one_of_each_keeps_the_first_of_a_group_and_texts_without_words(spark):
    text = "a quick text of several words that is long enough to compare"
    docs = spark.createDataFrame([(3, text), (1, text), (1, text), (2, None), (None, text), (9, "other")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0) for r in one_of_each(docs).collect()) == [0, 1, 2, 9]


def test_components_of_chains_stars_and_loops(spark):
    rnd = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 60)] + [(5, 5), (None, 3)]
    links += [(rnd.randrange(1000, 1300), rnd.randrange(1000, 1300)) for _ in range(150)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == components({x for link in real for x in link}, real)


def test_embedding_links_equal_brute_force_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([c + rng.normal(size=(rng.integers(1, 12), 16)) * 0.05 for c in centres])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [1e-200] * 16, [1e-200] * 16]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(10_000 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    found = sum(got[i]["n_links"] for i in range(len(vectors)))
    assert all(got[i]["n_links"] <= n for i, n in enumerate(near.sum(axis=1)))
    assert found >= 0.9 * near.sum()
    assert [got[10_000 + i]["n_links"] for i in range(10)] == [0] * 6 + [1] * 4
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())
    assert len(got) == len(rows)


def test_equal_vectors_count_as_links_and_repeated_rows_do_not(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 8)).astype(np.float32)
    near = base[0] * np.float32(1.5) + np.float32(0.001)
    rows = [(i, base[i].tolist(), i) for i in range(60)] + [(100 + i, base[0].tolist(), 0) for i in range(2500)] + [(5000, near.tolist(), 0), (5000, near.tolist(), 0)]
    found = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, component_id long")).collect()
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found}
    assert len(found) == len(rows)
    assert {got[i] for i in (0, 5000, *range(100, 2600))} == {(2501, 0)}


def test_links_of_an_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("count", [32, 4096])
def test_pairs_at_the_threshold_share_a_list(count):
    """Nine of ten pairs are found even at the lowest cosine that links and with the most reference points."""
    rng = np.random.default_rng(2)
    points, a, other = (_units(rng.normal(size=(n, 64))) for n in (count, 2000, 2000))
    aside = _units(other - (other * a).sum(axis=1)[:, None] * a)
    b = 0.95 * a + (1 - 0.95**2) ** 0.5 * aside
    keys = [_list_keys(np.argsort(-(v @ points.T), axis=1)[:, :NEAREST]) for v in (a, b)]
    assert (keys[0][:, :, None] == keys[1][:, None, :]).any(axis=(1, 2)).mean() >= 0.9


def test_very_long_texts_at_the_threshold_are_linked(spark):
    """Among a million shingles some agree in half of their hash; the link must not depend on them."""
    words = [f"w{i}" for i in range(1_000_002)]
    # 1,000,000 and 900,000 shingles, all of the second in the first: exactly nine tenths; one fewer is below.
    texts = [(1, " ".join(words)), (2, " ".join(words[:900_002])), (3, " ".join(words[:900_001]))]
    got = {r.doc_id: r.component_id for r in similar_texts(spark.createDataFrame(texts[:2], "doc_id long, text string"), words=3, percent=90).collect()}
    assert got == {1: 1, 2: 1}
    got = {r.doc_id: r.component_id for r in similar_texts(spark.createDataFrame(texts[::2], "doc_id long, text string"), words=3, percent=90).collect()}
    assert got == {1: 1, 3: 3}
