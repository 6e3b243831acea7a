"""The pipeline from raw documents to sequences: what each stage drops, and rows that are odd or missing."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sensorcast.session import read_table


@pytest.fixture()
def source(data_root, copied):
    """The smallest tables, with rows made up for the test and columns whose names stages use themselves."""
    folder = copied(f"{data_root}/sf0.001")
    table = pq.read_table(f"{folder}/documents.parquet")
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(n))
    copy, passage = words(200), words(90)
    item = next(t for t in pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist() if t and len(t.split()) > 12)
    texts = [copy, copy, f"{words(80)} {passage} {words(80)}", f"{words(80)} {passage} {words(80)}", f"{words(60)} {item} {words(60)}", None, ""]
    new = [{"doc_id": 10**6 + k, "text": t, "lang": None, "source": None, "n_chars": len(t or "")} for k, t in enumerate(texts)]
    table = pa.concat_tables([table, pa.Table.from_pylist(new, table.schema)])
    table = table.append_column("shard", pa.array(["x"] * len(table))).append_column("n_tokens", pa.array([None] * len(table), pa.int64()))
    pq.write_table(table, f"{folder}/documents.parquet")
    return folder


def test_decisions_of_stages_take_effect(spark, source):
    stages = dict(corpus_pipeline.STAGES)
    docs = read_table(spark, source, "documents")
    made = docs.where("doc_id >= 1000000")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, source).columns == docs.columns, name
    ids = lambda frame: sorted(r.doc_id - 10**6 for r in frame.collect())
    assert ids(stages["near duplicates"](spark, made, source)) == [0, 2, 3, 4, 5, 6]
    cut = {r.doc_id - 10**6: r for r in stages["repeated passages"](spark, made.where("doc_id > 1000000"), source).collect()}
    assert len(cut) == 6 and all(len(cut[k].text.split()) < 170 and cut[k].n_chars == len(cut[k].text) for k in (2, 3))
    assert ids(stages["benchmark decontamination"](spark, made, source)) == [0, 1, 2, 3, 5, 6]


def test_passages_of_some_fifty_words_are_cut(spark, source):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(n))
    # Made up for the test: 55 words in 329 bytes, in two documents that share nothing else.
    passage = words(55)
    docs = spark.createDataFrame([(k, f"{words(90)} {passage} {words(90)}") for k in range(2)], "doc_id long, text string")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, source).collect()
    # The spaces around it repeat as well, so the words next to them join.
    assert [len(r.text.split()) for r in cut] == [179, 179]


def test_every_kept_document_is_packed(spark, source):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, source).collect()}
    given = {r.doc_id for r in read_table(spark, source, "documents").collect()}
    assert packed <= given and len(packed) > len(given) / 3
    assert 10**6 + 1 not in packed and 10**6 + 4 not in packed


def test_no_documents(spark, source):
    table = pq.read_table(f"{source}/documents.parquet")
    pq.write_table(table.slice(0, 0), f"{source}/documents.parquet")
    assert corpus_pipeline.run(spark, source).count() == 0
