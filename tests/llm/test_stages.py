"""Corpus filters on made-up rows with missing and shared ids."""

from tunetally.llm.stages import one_per_group

SCHEMA = "doc_id long, text string, kept string"


def test_one_row_of_each_group_stays(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(50)) for name in "ab")
    rows = [(1, first, "x"), (1, second, None), (2, first, "y"), (None, first + " more", "x"), (None, "c " + second, "x"), (3, None, "x"), (4, "", "x"), (4, "", "x")]
    found = one_per_group(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["doc_id", "text", "kept"]
    texts = [r.text for r in found.collect()]
    assert len(texts) == 5 and sorted(map(str, (text for text in texts if not text))) == ["", "", "None"]
    assert sum("a7 " in text for text in texts if text) == sum("b7 " in text for text in texts if text) == 1
    assert one_per_group(spark.createDataFrame([], SCHEMA)).count() == 0
