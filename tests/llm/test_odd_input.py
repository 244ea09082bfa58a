"""Empty tables, odd texts and clashing column names for every scoring operator, and the stages of the pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagtally.llm import decontamination, fingerprint, quality, secret_scan, simhash, toxicity, url_filters

# Made up for the tests.
TEXTS = [None, "", " \n", "one", "ß 😀", "token=abcdefgh1 " * 3, "x " * 50_000, "same text", "same text"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Names that operators use for their own columns.
    return table.withColumns({n: F.lit("mine") for n in ("label", "id", "score", "kinds", "candidate_id", "fingerprint", "url", "rule")})


@pytest.mark.parametrize("learner", [toxicity.fit_toxicity, quality.fit_quality])
def test_scores_of_odd_texts(spark, docs, learner):
    # A sample without rows teaches nothing, but every text still gets a score.
    for rows in ([], [(b"good text", 1), (b"bad text", 0), (None, 1)]):
        model = learner(spark.createDataFrame(rows, "text binary, label int"))
        scored = docs.select("doc_id", "score", model.scores(F.col("text")).alias("new"))
        got = scored.collect()
        assert len(got) == len(TEXTS) and all(0 <= r["new"] <= 1 and r["score"] == "mine" for r in got)
        assert got[7]["new"] == got[8]["new"] and got[0]["new"] == got[1]["new"]
        assert scored.limit(0).count() == 0


def test_secrets_and_sketches_of_odd_texts(docs):
    spans = {r["doc_id"]: len(r["spans"]) for r in secret_scan.find_secrets(docs).collect()}
    assert spans == {i: 3 if i == 5 else 0 for i in range(len(TEXTS))}
    sketches = [r[0] for r in docs.orderBy("doc_id").select(fingerprint.sketch(F.col("text"))).collect()]
    assert sketches[0] == sketches[1] and sketches[7] == sketches[8] != sketches[6]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    rules = spark.createDataFrame(url_filters.CRAWL_RULES, "host string, path string, verdict string")
    items = spark.createDataFrame([("i", "a b")], "item_id string, text string")
    for result in (secret_scan.find_secrets(none), simhash.near_duplicates(none), url_filters.judge_urls(none.select("url"), rules),
                   none.select(fingerprint.sketch(F.col("text"))), none.select(decontamination.passages(F.col("text"), items))):
        assert result.count() == 0


def test_stages_keep_clean_documents(spark, tmp_path):
    passage = " ".join(f"item{i}" for i in range(12))
    clean = [" ".join(f"w{d}x{i}" for i in range(60)) for d in range(6)]
    texts = [*clean, clean[0], f"{clean[1][:200]} tail {passage} end", passage]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_copies(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7, 8] and kept.columns == docs.columns
    cut = {r["doc_id"]: r for r in corpus_pipeline.cut_benchmarks(spark, kept, str(tmp_path)).collect()}
    assert sorted(cut) == [0, 1, 2, 3, 4, 5, 7] and all(cut[i]["text"] == clean[i] for i in range(6))
    assert "item" not in cut[7]["text"] and cut[7]["n_chars"] == len(cut[7]["text"])
    placed = corpus_pipeline.deal_shards(spark, kept, str(tmp_path))
    assert placed.count() == 8 and placed.columns == [*docs.columns, "shard"]
