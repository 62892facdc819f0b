"""Which labelled documents models learn from."""

from __future__ import annotations

from tapeworks.llm import examples


def test_documents_are_drawn_by_their_labels(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, f"text {i}" if i % 10 else None) for i in range(200)] + [(3, "text 3"), (500, "x" * 999), (None, "y")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 4 == 0) for i in range(180)] + [(3, False), (500, True), (None, True), (190, None)], "doc_id long, good boolean")
    labels = labels.selectExpr("doc_id", "cast(good as int) good", "'clash' text")
    texts, good = examples.draw(docs, labels, "good", 1000, 100)
    want = [(b"" if i % 10 == 0 else f"text {i}".encode(), int(i % 4 == 0)) for i in range(180)]
    assert sorted(zip(texts, good, strict=True)) == sorted(want)
    texts, good = examples.draw(docs, labels, "good", 20, 100)
    assert good.count(0) == 20 and 19 <= good.count(1) <= 20 and (texts, good) == examples.draw(docs.repartition(7), labels, "good", 20, 100)
    assert examples.draw(no_docs, labels, "good", 20, 100) == ([], [])
    assert examples.draw(odd_docs, labels.limit(0), "good", 20, 100) == ([], [])
