"""Near copies are found whatever their ids are. All texts are made up for the test."""

from crease.llm import near_duplicates


def test_near_copies_with_missing_and_repeated_ids(spark):
    def text(name, changed=""):
        return " ".join(f"{name}{k}" for k in range(100)) + changed

    rows = [(None, text("a")), (None, text("a", " more")), (None, text("b")), (3, text("b", " more")),
            (5, text("c")), (5, text("d")), (6, text("c", " more")), (7, text("d", " more"))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in found) == [
        (0, 96, 0), (0, 96, 3), (0, 97, 0), (3, 97, 3), (5, 96, 5), (5, 96, 5), (6, 97, 5), (7, 97, 5)]
