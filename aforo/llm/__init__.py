"""Preparation of text and web corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables: web archives (``warc``), nearest neighbours (``neighbours``),
secrets (``secrets``), language-model scores (``lm``), language (``langid``),
toxicity (``toxicity``), near duplicates (``neardup``), benchmark leaks
(``decontam``), licences (``licences``) and source mixing (``mixing``).
"""
