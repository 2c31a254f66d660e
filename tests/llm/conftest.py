import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table from (text, lang, source) rows; ids count from 0."""
    def make(rows):
        return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t))
                                      for i, (t, lang, source) in enumerate(rows)], DOCS)
    return make


@pytest.fixture(scope="session")
def odd_docs(docs_of, spark):
    """Null, empty, blank, repeated and very long texts, a repeated row, a null id, and columns named like results."""
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    rows = docs_of([(None, None, None), ("", "en", "a"), (" \n\t ", "en", "a"), ("same text here now", "en", None),
                    ("same text here now", "en", "b"), (long, None, "b"), ("…—!?", "en", "a")])
    extra = spark.createDataFrame([(3, "same text here now", "en", None, 18), (None, "no id", "en", "a", 5)], DOCS)
    from pyspark.sql import functions as F
    return rows.union(extra).select("*", F.lit("mine").alias("score"), F.lit(1).alias("a.b"), F.lit(2).alias("derived"))
