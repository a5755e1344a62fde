"""Components by common shingles against a comparison of all pairs, on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from pulsekit.llm import overlap
from pulsekit.llm.overlap import overlap_groups

SCHEMA = "doc_id long, text string, n long, key string, cluster string"


def plain(rows, percent=90):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = frozenset(tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))) if words else frozenset()
    root = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    return {i: (len(s), root[i]) for i, s in sets.items()}


def documents(seed):
    """Chains of edited copies, a crowd around one passage, very short and very long texts, and copies."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 7)))
    texts = [None, "", "\t ", "one", "ONE", "one two", "one two three", "long " * 20_000, " ".join(map(str, range(11))), " ".join(map(str, range(12)))]
    for _ in range(12):
        text = [word() for _ in range(draw.choice([11, 12, 30, 80, 200]))]
        for _ in range(draw.randint(1, 10)):
            texts.append(" ".join(text))
            text[draw.randrange(len(text))] = word()
            text += [word()] * draw.randint(0, 1)
    passage = [word() for _ in range(120)]
    for _ in range(90):
        copy = passage + [word() for _ in range(draw.randint(0, 14))]
        copy[draw.randrange(120)] = word()
        texts.append(" ".join(copy))
    texts += texts[15:25] + [texts[30].upper()]
    draw.shuffle(texts)
    return [(3 * i, t, None, "x", "y") for i, t in enumerate(texts)]


@pytest.mark.parametrize(("bin_size", "crowd"), [(500_000, 4096), (2_000, 5)])
def test_components_match_all_pairs(spark, monkeypatch, bin_size, crowd):
    monkeypatch.setattr(overlap, "CROWD", crowd)
    rows = documents(bin_size)
    got = overlap_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), bin_size=bin_size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain(rows)
    assert len(got) == len(rows)


def test_repeated_ids_and_no_rows(spark):
    long = " ".join(map(str, range(40)))
    rows = [(7, "other text", 0, "", ""), (7, long + " more", 0, "", ""), (7, long + " more", 0, "", ""), (5, long, 0, "", ""), (9, None, 0, "", "")]
    got = overlap_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(5, 38, 5), (7, 1, 7), (7, 39, 5), (7, 39, 5), (9, 0, 9)]
    assert overlap_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_passages_do_not_chain_texts(spark, monkeypatch):
    """Each text shares a passage with the next one; only the two near copies are left to compare in full."""
    passage = lambda i: [f"p{i}w{j}" for j in range(6)]
    texts = [" ".join(passage(i) + [f"t{i}w{j}" for j in range(90)] + passage(i + 1)) for i in range(40)]
    rows = [(i, t, None, "", "") for i, t in enumerate([*texts, texts[7] + " end"])]
    compared, whole = [], overlap.links_of

    def links_of(docs, members, *args):
        compared.extend(r.first for r in members.collect())
        return whole(docs, members, *args)

    monkeypatch.setattr(overlap, "links_of", links_of)
    got = overlap_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(compared) == [7, 40]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain(rows)


def test_links_of_near_copies_grow_with_their_number(spark, monkeypatch):
    """Each copy changes one word of the same text, so all of them are near each other."""
    words = [f"w{j}" for j in range(100)]
    rows = [(i, " ".join([*words[: i % 100], f"x{i}", *words[i % 100 + 1 :]]), None, "", "") for i in range(300)]
    linked, whole = [], overlap.components

    def components(links):
        linked.append(links.count())
        return whole(links)

    monkeypatch.setattr(overlap, "components", components)
    got = overlap_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_shingles, r.component_id) for r in got} == {(98, 0)}
    assert max(linked) <= 30 * len(rows)


def test_linked_sets_have_a_rare_part_in_common():
    draw = np.random.default_rng(7)
    for n in [9, 10, 19, 40, 300, 2000]:
        for _ in range(50):
            a = draw.integers(-(1 << 62), 1 << 62, n)
            new = draw.integers(0, n // 19 + 1)
            b = np.sort(np.r_[a[new:], draw.integers(-(1 << 62), 1 << 62, new)])
            often = {g: draw.integers(0, 4) for g in [*a.tolist(), *b.tolist()]}
            parts = [overlap.rare_parts(np.sort(s), np.array([often[g] for g in np.sort(s).tolist()]), 2 * n // 19 + 1, 0) for s in (a, b)]
            assert np.intersect1d(*parts).size


def test_texts_that_no_bin_needs_are_left_out_before_the_join(spark):
    docs = spark.range(-50, 5000).selectExpr("id AS doc_id", "'made up' AS text", "1 AS row").union(spark.sql("SELECT NULL, 'no id', 1"))
    members = docs.where("doc_id % 100 = 0 OR doc_id IS NULL").selectExpr("doc_id AS first")
    left = [r.doc_id for r in overlap.likely(docs, members).collect()]
    assert {None, *range(0, 5000, 100)} <= set(left) and len(left) == len(set(left)) < 100
