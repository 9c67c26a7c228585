"""Which rows stay of near duplicates."""

from clickshield.llm import simhash


def test_one_row_of_each_component_stays_whatever_the_ids(spark):
    first, second, third = ("a cat sat on the mat", "rain fell all day long in town", "seven ships left the old harbour")
    rows = [(None, first), (None, first), (2, second), (None, second), (3, second), (5, third), (5, first + " again and again")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[5], rows[6]], key=str)
