"""Languages of documents, and the samples they are learned from."""

from pyspark.sql import functions as F

from clickshield.llm import language


def test_numbers_and_signs_are_no_language(spark):
    profiles = {"en": {"e": 0, "t": 1, "²": 2}, "fr": {"e": 0, "l": 1}}
    texts = [("² ½ 3 ٣",), ("",), (None,), ("2 ² tt",)]  # the last one is made up to hold letters too
    found = language.predict_language(spark.createDataFrame(texts, "text string"), profiles).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en"]


def test_samples_have_the_lowest_hashes_of_each_language(spark):
    lang = F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 1000 == 1, "few").otherwise("common")
    rows = spark.range(20_000).select(lang.alias("lang"), F.shiftrightunsigned(F.xxhash64("id"), 1).alias("at"))
    repeated = rows.orderBy("at").limit(1).crossJoin(spark.range(5000)).select("lang", "at")  # copies of one row
    hashes = {}
    for name, at in rows.collect():
        hashes.setdefault(name, []).append(at)
    found = {row["lang"]: row["last"] for row in language.sample_ends(rows.union(repeated), 50).collect()}
    assert found == {name: sorted(own)[:50][-1] for name, own in hashes.items()}
