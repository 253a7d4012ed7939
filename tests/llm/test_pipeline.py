"""The corpus pipeline from end to end. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, source string, lang string"


def prose(draw, n=150):
    return " ".join(draw.choice(("alder", "birch", "cedar", "elm", "fir")) + str(draw.randrange(999)) for _ in range(n))


def stored(spark, folder, rows, good):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    (spark.createDataFrame([(i, 1, 0) for i in good], "doc_id long, quality int, toxic int")
     .write.parquet(f"{folder}/labels.parquet"))


@pytest.fixture()
def with_stages(monkeypatch):
    """What every stage returned, by its name."""
    seen = {}
    real = corpus_pipeline.stage
    monkeypatch.setattr(corpus_pipeline, "stage", lambda df, name: seen.setdefault(name, real(df, name)))
    return seen


def test_every_stage_takes_effect(spark, scratch, with_stages):
    draw = random.Random(4)
    rows = [(i, prose(draw), f"s{i % 2}", "en") for i in range(60)]
    passage = prose(draw, 60)
    rows += [(60, rows[3][1], "s0", "en"), (61, rows[4][1] + " more", "s1", None), (62, None, None, None), (63, "", "s0", "en"),
             (64, "too short", "s0", "en"), (65, "buy now " * 200, "s1", "en"), (66, prose(draw) + " " + passage, "s0", "en"),
             (67, prose(draw) + " " + passage, None, "en")]
    stored(spark, scratch, rows, range(0, 60, 3))
    tokens = corpus_pipeline.run(spark, scratch)

    def ids(name):
        return {r["doc_id"] for r in with_stages[name].collect()}

    assert ids("quality_rules") == set(range(62)) | {66, 67}
    assert ids("near_duplicates") == set(range(60)) | {66, 67}
    cut = {r["doc_id"]: r["text"] for r in with_stages["repeated_text"].collect()}
    assert cut[5] == rows[5][1] and passage not in cut[66] and passage not in cut[67]
    for name in ("quality_rules", "near_duplicates", "repeated_text", "source_mix"):
        assert with_stages[name].columns == ["doc_id", "text", "source", "lang"]
    assert tokens.count() == with_stages["source_mix"].count() > 60


def test_no_documents(spark, scratch):
    stored(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
