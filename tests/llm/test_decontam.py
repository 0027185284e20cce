import random
import re

from aforo.llm.decontam import benchmark_matches, judge, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    own, hit, matched = words(text), set(), set()
    for item_id, item in items:
        target = words(item)
        width = min(13, len(target))
        windows = {tuple(target[at : at + width]) for at in range(len(target) - width + 1)} if width else set()
        for at in range(len(own) - width + 1):
            if tuple(own[at : at + width]) in windows:
                hit.update(range(at, at + width))
                matched.add(item_id)
    return len(own), len(hit), sorted(matched)


def tables(spark):
    draw = random.Random(1)
    items = [(n, " ".join(draw.choices("abcdef", k=draw.choice([3, 12, 13, 14, 40])))) for n in range(30)] + [(50, None), (51, "--"), (52, "Año ñu")]
    texts = [" ".join(draw.choices("ABcdefg", k=draw.choice([2, 20, 200]))) for _ in range(40)]
    texts += [None, "", "x " * 500 + items[4][1] + ", x" * 30_000, "el año, ÑU? año ñu", items[4][1] * 2]
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, spans int").repartition(3)
    return docs, spark.createDataFrame([(*item, 0) for item in items], "item_id long, text string, doc_id int"), texts, items


def test_matches_equal_a_plain_search_in_one_block_or_many(spark):
    docs, benchmark, texts, items = tables(spark)
    for block_bytes in (10**6, 200):
        got = {r.doc_id: r for r in judge(benchmark_matches(docs, benchmark, block_bytes)).collect()}
        for n, text in enumerate(texts):
            assert (got[n].n_words, got[n].n_hit, got[n].item_ids) == brute(text, items)


def test_contaminated_documents_go(spark):
    docs, benchmark, texts, items = tables(spark)
    found = [brute(text, items) for text in texts]
    clean = [n for n, (size, hit, _) in enumerate(found) if not (hit and hit * 20 >= size)]
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == clean
    assert remove_contaminated(docs, benchmark.where("item_id < 0")).count() == len(texts)
