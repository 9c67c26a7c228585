"""Mixes of repeated rows."""

from clickshield.llm import mixing


def test_repeated_rows_meet_their_target(spark):
    # Made-up documents: equal rows make up one source, and the others repeat under clashing column names.
    rows = [(None, "ten words " * 5, "a", 1)] * 1000 + [(i, "one two three four", "b", i) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, row_hash int")
    found = mixing.mix_sources(documents, [1, 4])
    target = found.where("source = 'a'").first()["target"]
    assert abs(found.where("source = 'a'").groupBy().sum("taken").first()[0] - target) <= 10
    mixed = mixing.take_mix(documents, [1, 4])
    assert mixed.columns == documents.columns
    assert abs(10 * mixed.where("source = 'a' and row_hash = 1").count() - target) <= 10
    assert mixed.where("source = 'b'").where("doc_id <> row_hash").isEmpty()
