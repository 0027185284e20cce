import random
from itertools import combinations

import numpy as np

from aforo.llm.neardup import (
    FREQUENCY_CELLS, SIMILARITY, WordNumbers, _mixed, damped, inverse_frequencies, keep_one_of_each, near_duplicates, plausible,
    shingles, weighted_jaccard, weighted_samples, word_numbers,
)

WORDS = [f"w{n}" for n in range(3000)]


def text(seed, length=300):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


def changed(words, *places):
    words = words.split()
    for at in places:
        words[at] = f"changed{at}"
    return " ".join(words)


def docs(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, band string").repartition(3)


def classes(spark, rows):
    return {r.doc_id: r.class_id for r in near_duplicates(docs(spark, rows)).collect()}


def test_copies_and_near_copies_share_a_class(spark):
    one, other = text(1), text(2)
    got = classes(spark, [
        (10, one), (11, one), (12, one.upper().replace(" ", ", ")), (13, changed(one, 5)), (14, changed(one, 200)),
        (20, other), (21, changed(other, *range(0, 300, 5))), (30, None), (31, ""), (32, "..."), (40, "two words"), (41, "Two words!"), (42, "two"),
    ])
    assert got == {10: 10, 11: 10, 12: 10, 13: 10, 14: 10, 20: 20, 21: 21, 30: 30, 31: 31, 32: 32, 40: 40, 41: 40, 42: 42}


def test_a_crowd_of_near_copies_is_one_class(spark):
    # Each differs from the original in one place of its own, and more copies agree on a band than fit into a block.
    one = text(3)
    rows = [(n, changed(one, n % 300) + f" end{n}") for n in range(700)]
    assert set(classes(spark, rows).values()) == {0}


def test_near_copies_of_common_passages_meet(spark):
    # Each passage is in a third of all documents, and nearly all of two that differ in their last words.
    passages = [text(f"passage {n}", 200) for n in range(60)]
    rows = [(1000 + n, " ".join(random.Random(n).sample(passages, 20))) for n in range(300)]
    rows += [(2 * n + k, f"{passage} {text(f'end {n} {k}', 16)}") for n, passage in enumerate(passages) for k in (0, 1)]
    got = classes(spark, rows)
    assert [got[2 * n + 1] for n in range(60)] == [2 * n for n in range(60)]


def test_one_of_each_is_kept_with_all_columns(spark):
    one = text(4)
    kept = keep_one_of_each(docs(spark, [(5, one), (3, one), (7, None), (8, text(5))]))
    assert kept.columns == ["doc_id", "text", "band"]
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]
    assert near_duplicates(docs(spark, [])).count() == 0


def test_rows_without_an_id_are_classes_of_their_own(spark):
    rows = near_duplicates(docs(spark, [(1, text(6)), (2, text(6)), (None, text(6)), (None, text(6)), (None, None)])).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 1, 2, True), (2, 1, 2, False), *[(None, None, 1, True)] * 3]


def test_classes_are_those_of_all_pairs(spark):
    # Texts of one family share 60 to 95 percent of a passage, on both sides of the threshold.
    rows = []
    for family in range(12):
        base = text(f"family {family}", 240).split()
        for member in range(20):
            draw, own = random.Random(f"{family} {member}"), list(base)
            first = draw.randrange(240)
            own[first : first + draw.randrange(4, 60)] = text(f"own {family} {member}", draw.randrange(4, 60)).split()
            rows.append((family * 100 + member, " ".join(own)))
    frame = docs(spark, rows)
    idf, numbers = damped(inverse_frequencies(frame)), WordNumbers()
    sets = {doc_id: shingles(word_numbers(own.encode(), numbers)) for doc_id, own in rows}
    expected = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        if weighted_jaccard(sets[a], sets[b], idf) >= SIMILARITY and expected[a] != expected[b]:
            least, other = sorted((expected[a], expected[b]))
            expected = {doc_id: least if own == other else own for doc_id, own in expected.items()}
    assert {r.doc_id: r.class_id for r in near_duplicates(frame).collect()} == expected
    assert 20 < len(set(expected.values())) < 230


def test_profiles_rule_out_no_similar_pair():
    numbers, idf = WordNumbers(), np.ones(FREQUENCY_CELLS)
    for seed in range(300):
        one = text(f"pair {seed}")
        pair = [shingles(word_numbers(own.encode(), numbers)) for own in (one, changed(one, *range(seed % 7, 300, 50)))]
        weights = [np.array([own[1].sum()], dtype=float) for own in pair]
        samples = [_mixed(weighted_samples(own[0], own[1].astype(float))).astype(np.uint8)[None] for own in pair]
        similarity = weighted_jaccard(*pair, idf)
        assert similarity < SIMILARITY or plausible(tuple(weights), tuple(samples), SIMILARITY)[0]
        assert not plausible((weights[0], weights[1] * 0.79), tuple(samples), SIMILARITY)[0]
