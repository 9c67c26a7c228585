"""All corpus queries and the pipeline over made-up odd tables: nulls, repeats, long texts, clashing columns, no rows."""

import pytest

import corpus_pipeline
from clickshield.llm import queries

LONG = " ".join(f"word{i % 977}" for i in range(30_000))
DOCUMENTS = [(1, "One text.", "en", "a", 9), (1, "One text.", "en", "a", 9), (2, None, None, None, None), (3, "", "en", None, 0),
             (None, "No id here.", "de", "b", 1), (None, None, None, "b", None), (4, LONG, "en", "a", 1), (5, LONG, None, "b", 1),
             (6, " \t\n", "fr", "c", 3), (7, "?!", "fr", "c", 2), (100, "\x85 <|endoftext|>   x", "de", "a", 5)]
EXTRA = ", score string, shard string, fingerprint int, key int, copies int, items int, row_hash int, anchor int, level int"
TABLES = {
    "documents": ("doc_id long, text string, lang string, source string, n_chars long" + EXTRA, [(*d, *[None] * 9) for d in DOCUMENTS]),
    "labels": ("doc_id long, quality int, toxic int", [(1, 1, 0), (1, 1, 1), (None, 0, 1), (4, None, None), (999, 1, 1)]),
    "benchmark": ("item_id long, text string", [(1, "One text"), (1, "One text"), (None, "no id"), (2, None), (3, "")]),
    "pages": ("page_id long, url string, html string, text string", [(1, None, None, "x"), (2, "u", "", "x"), (None, "u", "<p>a<b", "x")]),
    "embeddings": ("vec_id long, embedding array<float>, label int", [
        (0, [1.0, 0.5], 1), (100, [1.0, 0.5], 1), (1, None, 1), (2, [None, 1.0], 1), (3, [float("nan"), 1.0], 1), (None, [1.0, 1.0], 1),
        (4, [float("inf"), 1.0], 1), (5, [], 1), (6, [1.0, 0.5], 1), (6, [1.0, 0.5], 1)]),
}
EVERY_DOCUMENT = [queries.curve_shards, queries.near_duplicate_groups, queries.benchmark_hits, queries.token_sequences,
                  queries.source_mix, queries.repeated_passages, queries.document_languages, queries.document_toxicity]


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp(request.param)
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows if request.param == "odd" else [], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), len(DOCUMENTS) if request.param == "odd" else 0


@pytest.mark.parametrize("query", EVERY_DOCUMENT, ids=lambda query: query.__name__)
def test_every_document_has_its_row(spark, tables, query):
    assert len(query(spark, tables[0]).collect()) == tables[1]


def test_pages_vectors_and_pipeline(spark, tables):
    folder, count = tables
    assert len(queries.page_texts(spark, folder).collect()) == (3 if count else 0)
    found = queries.nearest_vectors(spark, folder).where("query_id = 0").collect()
    assert sorted((r.rank, r.vec_id) for r in found) == ([(1, 6), (2, 6), (3, 100), (4, 5)] if count else [])
    corpus_pipeline.run(spark, folder).collect()
