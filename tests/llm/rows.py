"""Small document tables with odd rows: nulls, empty and repeated texts, other columns with names the operators use."""

EXTRA = "doc string, body string, row int, fingerprint string, n_words int, spans string, digest string, key string"


def documents(spark, texts, langs=None):
    rows = [
        (None if n == len(texts) - 1 else n, text, (langs or ["en"] * len(texts))[n], "s", *("x", "y", 1, "z", 2, "s", "d", "k"))
        for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {EXTRA}")


def empty(spark):
    return spark.createDataFrame([], f"doc_id long, text string, lang string, source string, {EXTRA}")
