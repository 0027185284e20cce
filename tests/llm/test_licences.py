from collections import Counter

from aforo.llm.licences import NOTICES, count_passages, find_licences, own_pairs, train_licence_model


def test_notices_are_named_and_prose_is_not(spark, sf_small):
    model = train_licence_model(spark.read.parquet(f"{sf_small}/documents.parquet"))
    # Made up for the test.
    texts = [
        "Released under the MIT License", "Some words.\nLicensed under the Apache License, Version 2.0\nMore words.", "Licensed under CC BY-SA 4.0",
        "A driving licence is required for this post", "", None, "The river rose again on Monday.",
        "Released under the MIT License\n" + "The river rose again. " * 5000 + "\nLicensed under the Apache License, Version 2.0",
    ]
    docs = spark.createDataFrame([(n, t, 0.5) for n, t in enumerate(texts)], "doc_id long, text string, probability double")
    got = {r.doc_id: r.licences for r in find_licences(docs, model).collect()}
    assert [got[n] for n in range(len(texts))] == [["MIT"], ["Apache"], ["CC-BY-SA"], [], [], [], [], ["Apache", "MIT"]]
    assert find_licences(docs.limit(0), model).count() == 0


def test_notices_are_found_across_lines_and_beside_each_other(spark, sf_small):
    model = train_licence_model(spark.read.parquet(f"{sf_small}/documents.parquet"))
    # Made up for the test.
    prose = "The river rose again on Monday and fell on Friday. " * 7
    texts = {
        "Licensed under the MIT License or the Apache License, Version 2.0": ["Apache", "MIT"],
        "Some words.\r\nLicensed under the Apache\r\nLicense, Version 2.0": ["Apache"],
        f"{prose}Released under the MIT License. {prose}Licensed under CC BY-SA 4.0. {prose}": ["CC-BY-SA", "MIT"],
        "This work is licensed under the GNU Affero General Public License, version 3": ["AGPL"],
        "Licensed under the Apache\n\nLicense, Version 2.0": [],
    } | {notice: [family] for family, notice in NOTICES}
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in find_licences(docs, model).collect()}
    assert {text: got[n] for n, text in enumerate(texts)} == texts
    assert all(own_pairs(*notice) for notice in NOTICES)


def test_identifiers_and_titles_are_named_and_denials_are_not(spark, sf_small):
    model = train_licence_model(spark.read.parquet(f"{sf_small}/documents.parquet"))
    # Made up for the test.
    texts = {
        "SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0\nint main() { return 0; }": ["GPL"],
        "The MIT License (MIT)": ["MIT"],
        "Licensed under the Apache-2.0 license": ["Apache"],
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991": ["GPL"],
        "This text is not licensed under the MIT License": [],
        "The report is not released under CC0 1.0 Universal.": [],
        "The river rose again. This work is not licensed under the Apache License, Version 2.0": [],
    }
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in find_licences(docs, model).collect()}
    assert {text: got[n] for n, text in enumerate(texts)} == texts


def test_the_prose_of_all_documents_counts(spark):
    # Made up for the test.
    docs = spark.range(6_000).selectExpr("concat('The river rose ', id, ' times.\n\nSee the terms of the work.\nOur licence ', id) AS text")
    docs = docs.union(spark.createDataFrame([(None,), ("",), (" \n",)], "text string"))
    got = Counter()
    for row in count_passages(docs).collect():
        got[tuple(row.pairs)] += row.n
    assert got == {(): 6_000, ("of the", "terms of", "the terms", "the work"): 6_000}
