"""Every stage of the corpus pipeline on small documents made up for these tests."""

import random

import pytest

import corpus_pipeline
from basketlens.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, id string, _id int"
ITEM = " ".join(f"question{i}" for i in range(25))


def prose(seed, words=120):
    """Invented sentences on lines of twelve words."""
    pick = random.Random(seed)
    text = [f"{pick.choice('abcdefgh')}{pick.choice(['or', 'an', 'il'])}{pick.randrange(400)}" for _ in range(words)]
    return "\n".join(" ".join(text[i : i + 12]).capitalize() + "." for i in range(0, words, 12))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 1, "clash", 2) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark):
    """Good documents 0 to 79 and junk from 1000 on, both labelled, and a benchmark item."""
    folder = run_dir(spark, "corpus-test")
    junk = [(1000 + i, f"$$$ ### win{i} %%% &&&\n" * 30, "a") for i in range(80)]
    table(spark, [(i, prose(i), "ab"[i % 2]) for i in range(80)] + junk).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(80)] + [(1000 + i, 0, 0) for i in range(80)] + [(None, 1, 0), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "yes"), (4, prose(6)[:12])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(docs):
    return sorted((r.doc_id is not None, r.doc_id or 0) for r in docs.collect())


def kept(*doc_ids):
    return sorted((i is not None, i or 0) for i in doc_ids)


def test_near_duplicates_leave_one_of_each_group(spark, tables):
    a, b, c = prose(1), prose(2), prose(3)
    edited = a.replace(a.split()[60], "changed", 1)
    # Id 7 repeats: one of its texts is a copy, the other stands alone.  The last rows are one row twice.
    docs = table(spark, [(1, a, "x"), (2, edited, "x"), (7, a, "x"), (7, b, "x"), (None, c, None), (None, c, None), (8, None, "x"), (9, "", "x")])
    found = corpus_pipeline.distinct_documents(spark, docs, tables)
    assert found.columns == docs.columns
    texts = [r.text for r in found.collect()]
    assert sorted(map(str, texts)) == sorted(map(str, [next(t for t in texts if t in (a, edited)), b, c, None, ""]))


def test_decontamination_removes_single_documents(spark, tables):
    leak = f"{prose(4)} {ITEM.upper()} {prose(5)}"
    docs = table(spark, [(1, leak, "x"), (1, prose(6), "x"), (None, leak, "x"), (None, prose(7), None), (3, None, "x"), (4, "", "x")])
    found = corpus_pipeline.unseen_documents(spark, docs, tables)
    assert found.columns == docs.columns and ids(found) == kept(1, None, 3, 4)


def test_classifier_and_rules_reject_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert ids(corpus_pipeline.good_documents(spark, docs, tables)) == kept(*range(80))
    odd = table(spark, [(1, prose(8), "x"), (1, "too short", "x"), (None, prose(9), None), (None, prose(9), None), (2, None, "x"), (3, "again and again " * 60, "x")])
    found = corpus_pipeline.clean_documents(spark, odd, tables)
    assert found.columns == odd.columns and ids(found) == kept(1, None, None)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_of_an_empty_table(spark, tables, name, stage):
    docs = table(spark, [(1, "x", "x")]).limit(0)
    found = stage(spark, docs, tables)
    assert found.count() == 0 and set(docs.columns) <= set(found.columns)


def test_whole_pipeline_keeps_clean_documents(spark, tables):
    mix = corpus_pipeline.run(spark, tables)
    found = {r.doc_id for r in mix.collect()}
    assert found <= set(range(80)) and len(found) >= 70  # the mix takes 1.5 times the words, some documents once, some twice
