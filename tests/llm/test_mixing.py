from collections import defaultdict

import pytest

from aforo.llm.mixing import mix_sources, take_mix

SIZES = {"a": 4000, "b": 200, "c": 9000, None: 900}


def docs(spark):
    rows = [(n, "w " * (1 + n % 7), source, 1) for source, many in SIZES.items() for n in range(many // 4)]
    rows = [(at, *row[1:]) for at, row in enumerate(rows)] + [(10**6, None, "a", 1), (10**6 + 1, "", "empty", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3)


def targets(sizes):
    """Share out the budget again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[n % 3] for n, s in enumerate(order)}
    left, open_, found = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= 2 * sizes[s]}
        for s in full or open_:
            found[s] = 2.0 * sizes[s] if full else weight[s] * level
        left -= sum(found[s] for s in full)
        open_ = open_ - full if full else set()
    return found


def test_sources_meet_their_targets(spark):
    table = docs(spark)
    source = {r.doc_id: r.source for r in table.collect()}
    rows = mix_sources(table).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 2 * r["size"]
    expected = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(expected[source[r.doc_id]])
    for name, words in taken.items():
        assert abs(words - expected[name]) <= 7
    assert sorted(map(tuple, mix_sources(table.repartition(5)).collect())) == sorted(map(tuple, rows))
    copies = {r.doc_id: r.copies for r in take_mix(table).collect()}
    assert all(copies.get(r.doc_id, 0) * r["size"] == r.taken for r in rows)


def test_no_documents(spark):
    assert mix_sources(docs(spark).limit(0)).count() == 0


def test_an_earlier_count_of_copies_is_replaced(spark):
    docs = spark.createDataFrame([(n, "a b c", "s", -1) for n in range(10)], "doc_id long, text string, source string, copies int")
    taken = take_mix(docs)
    assert taken.columns == ["doc_id", "text", "source", "copies"]
    assert {r.copies for r in taken.collect()} <= {1, 2}
