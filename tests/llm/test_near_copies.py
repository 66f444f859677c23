import random
import re
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm import near_copies
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.signature_tree import SignatureTree
from tests.llm.rows import SCHEMA, documents, odd_documents


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(pairs, vertices):
    group = {v: v for v in vertices}
    for a, b in pairs:
        low, high = sorted((group[a], group[b]))
        group = {v: low if g == high else g for v, g in group.items()}
    return group


def expected(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]]
    group = components(links, sets)
    return sorted((i, len(s), group[i]) for i, s in sets.items())


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at : at + draw.choice([0, 1])] = draw.choice([[], ["new%d" % draw.randrange(10**6)]])
    return " ".join(words)


@pytest.fixture(scope="module")
def chains():
    """Texts of many lengths with copies that drift further and further from the first."""
    draw, texts = random.Random(3), []
    for length in [4, 5, 8, 9, 10, 11, 13, 16, 20, 25, 30, 40, 60, 90, 130, 300] * 3:
        words = [f"w{draw.randrange(400)}" for _ in range(length)]
        for _ in range(6):
            texts.append(" ".join(words))
            words = edited(draw, words, draw.randint(0, max(1, length // 60))).split() or ["x"]
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 1 << 22), (5, 80, 1 << 22), (4, 85, 300)])
def test_groups_match_all_pairs(spark, chains, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    got = near_copies.group_near_copies(documents(spark, chains).repartition(6), words=size, percent=percent).collect()
    assert sorted(tuple(r) for r in got) == expected(list(enumerate(chains)), size, percent)


def test_similar_sets_always_share_a_piece():
    random_sets = np.random.default_rng(4)
    for _ in range(4000):
        size = int(random_sets.integers(2, 200))
        a = np.unique(random_sets.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        drop, add = random_sets.integers(0, size // 6 + 2, 2)
        b = np.unique(np.concatenate([random_sets.permutation(a)[drop:], random_sets.integers(0, 1 << 63, add, dtype=np.uint64)]))
        shared = len(np.intersect1d(a, b))
        if len(b) and not np.array_equal(a, b) and 100 * shared >= 85 * (len(a) + len(b) - shared):
            assert len(np.intersect1d(near_copies.piece_keys(a, 85), near_copies.piece_keys(b, 85)))


def test_bitmaps_rule_out_half_alike_sets_but_no_similar_ones():
    random = np.random.default_rng(5)
    for size in (1, 3, 20, 31, 32, 33, 600, 1024):
        base = random.integers(0, 1 << 63, size * 2, dtype=np.uint64)
        alike = [np.unique(base[:size]), np.unique(base[: size * 100 // 85])]
        apart = [np.unique(np.concatenate([base[size // 2 : size], random.integers(0, 1 << 63, size, dtype=np.uint64)])) for _ in range(3)]
        sets = alike + apart
        found = near_copies.maybe_similar([near_copies.bitmap(s) for s in sets], np.array(list(map(len, sets))), 85)
        assert found[:2].all()
        assert size < 600 or not found[2:].any()


def test_tree_links_what_all_pairs_link():
    draw = np.random.default_rng(5)
    sets = []
    for _ in range(40):
        base = draw.integers(0, 1 << 63, draw.integers(5, 80), dtype=np.uint64)
        sets += [np.unique(draw.permutation(base)[draw.integers(0, 5) :]) for _ in range(5)]
    sets = [s for s in sets if len(s)]
    tree = SignatureTree(sets, 85)
    pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]
    assert components(tree.links, range(len(sets))) == components(pairs, range(len(sets)))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(101, 100), (102, 101)] + [(200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in (100, 101, 102)}


def test_null_and_repeated_ids_keep_their_own_texts(spark):
    """Near copies of three texts: two copies without an id, and one whose id another text has too."""
    texts = [" ".join(f"t{k}-{i}" for i in range(100)) for k in range(4)]
    rows = [*enumerate(texts[:3], 10), (None, texts[0] + " end"), (None, texts[1] + " end"), (5, texts[2] + " end"), (5, texts[3])]
    got = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 10), (0, 11), (5, 5), (5, 5), (10, 10), (11, 11), (12, 5)]


def test_odd_rows(spark):
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_copies.group_near_copies(odd_documents(spark)).collect()), key=str)
    assert [r for r in got if r[0] in (1, 2, 3)] == [(1, 0, 1), (2, 0, 2), (3, 0, 3)]
    assert [r[0] for r in got] == [1, 2, 3, 4, 5, 5, 5, 6, 7, None]
    assert near_copies.group_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_of_each_group_one_document_stays_whatever_the_ids(spark):
    # made up: near copies with a null id, with the id of another text, and two documents without an id
    long = " ".join(f"word{i}" for i in range(100))
    rows = [(1, long), (2, long + " more"), (None, long + " again"), (2, "something else altogether here now"), (None, "x y z"), (None, "a b c"),
            (None, None), (3, None), (None, "one two three four five six seven"), (None, "One two three four five six seven")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS key", "1 AS gone")
    found = near_copies.drop_near_copies(df)
    assert found.columns == df.columns
    left = sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    expected = [rows[0], *rows[3:8]]
    assert [r for r in left if not str(r[1]).lower().startswith("one two")] == sorted(expected, key=str) and len(left) == len(expected) + 1
