"""The stages from documents to training sequences. Texts, insults and keys are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "spans string, score string, doc string, id string, copies string, size string, changed string")


def table(spark, texts, ids=None):
    rows = [(i, t, "en", None if n % 3 == 0 else f"s{n % 3}", len(t) if t is not None else None, *["own"] * 7) for n, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeinrstlmo", k=draw.randrange(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    key = hashlib.sha256(b"made up").hexdigest()
    texts = [prose(i) + (" you stupid idiot, you worthless moron" if i % 6 == 0 else "") for i in range(600)]
    texts += [texts[1], texts[2] + " end", f"password: {key}", None, "", "same", "same"]
    ids = [*range(604), None, 700, 700]
    root = tmp_path_factory.mktemp("corpus")
    table(spark, texts, ids).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(500)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_every_stage_keeps_the_columns_and_its_promise(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES[:-1]}
    assert all(df.schema.simpleString() == docs.schema.simpleString() for df in kept.values())
    rows = {name: df.collect() for name, df in kept.items()}
    assert sum(r["doc_id"] is not None and r["doc_id"] < 600 and r["doc_id"] % 6 == 0 for r in rows["toxicity"]) < 5 and len(rows["toxicity"]) > 490
    ids = [r["doc_id"] for r in rows["near_duplicates"]]
    assert sorted(i for i in ids if i is not None) == [*range(600), 602, 603, 700] and None in ids
    changed = [r for r in rows["secrets"] if "secret removed" in (r["text"] or "")]
    assert [r["doc_id"] for r in changed] == [602] and changed[0]["n_chars"] == len(changed[0]["text"]) and len(rows["secrets"]) == docs.count()
    assert all(r["spans"] == r["doc"] == "own" for df in rows.values() for r in df)


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, none, folder).isEmpty() for _, stage in corpus_pipeline.STAGES)


def test_a_run_goes_on_after_its_last_finished_stage(spark, folder, monkeypatch):
    done = []

    def recorded(name, stage, fails):
        def run(*arguments):
            if fails:
                raise RuntimeError("stopped for the test")
            done.append(name)
            return stage(*arguments)
        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [recorded(n, s, n == "mixing") for n, s in stages])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, "again")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [recorded(n, s, False) for n, s in stages])
    pieces = corpus_pipeline.run(spark, folder, "again")
    assert done == [name for name, _ in stages] and pieces.count() > 0
