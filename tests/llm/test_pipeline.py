"""The stages of the corpus pipeline on small invented documents, odd rows among them."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(name: str, n: int = 80) -> str:
    return " ".join(f"{name}{k}" for k in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    notice = "\n".join(f"shared notice {k} of the site" for k in range(4))
    texts = [(k, prose(f"w{k}x")) for k in range(20)]
    texts += [(30, prose("w3x")), (31, prose("w4x", 79) + " changed"), (32, f"{prose('p')}\n{notice}"), (33, f"{prose('q')}\n{notice}")]
    texts += [(40, prose("leak", 60) + " " + prose("own")), (50, None), (51, ""), (52, "too short"), (53, "same " * 90)]
    texts += [(None, prose("w5x")), (None, prose("nameless")), (60, prose("twin")), (60, prose("w6x")), (60, prose("other")), (60, prose("other"))]
    rows = [(i, t, "en", None if i == 2 else f"host{(i or 0) % 3}", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose("leak", 12)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
        docs = spark.createDataFrame(docs.collect(), SCHEMA)
        kept[name] = sorted(((r.doc_id if r.doc_id is not None else -1), r.text.split(" ")[0]) for r in docs.collect())
    good = [(k, f"w{k}x0") for k in range(20)] + [(32, "p0"), (33, "q0"), (-1, "nameless0"), (60, "twin0"), (60, "other0")]
    copies = [(30, "w3x0"), (31, "w4x0"), (-1, "w5x0"), (60, "w6x0"), (60, "other0")]
    assert kept["quality rules"] == sorted([*good, *copies, (40, "leak0")])
    # A whole text on one long line is a repeated line already; a null id comes first there.
    good = [(-1 if word == "w5x0" else i, word) for i, word in good]
    assert kept["near dedup"] == sorted([*good, (40, "leak0")])
    assert kept["decontamination"] == sorted(good)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert "notice" in texts[32] and "notice" not in texts[33]


def test_near_dedup_of_shared_and_missing_ids(spark):
    rows = [(1, prose("a")), (None, prose("a")), (2, prose("b")), (2, prose("a")), (2, prose("c")), (2, prose("c")), (None, prose("d")), (None, None), (3, "")]
    docs = spark.createDataFrame([(i, t, "en", "h", 1) for i, t in rows], SCHEMA)
    found = corpus_pipeline.near_dedup(spark, docs, "").collect()
    expected = [(1, prose("a")), (2, prose("b")), (2, prose("c")), (None, prose("d")), (None, None), (3, "")]
    assert sorted(((r.doc_id, r.text) for r in found), key=repr) == sorted(expected, key=repr)


def test_whole_run_and_empty_tables(spark, folder, tmp_path):
    places = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in places.collect()} == {*range(20), 32, 33, 60, None} - {5}
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
