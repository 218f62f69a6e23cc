"""Texts of unknown languages are rejected although the known ones hold some junk. All texts are made up for the test."""

import random

from crease.llm import languages


def test_junk_under_a_known_label_does_not_switch_rejection_off(spark):
    draw = random.Random(4)

    def text(letters):
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(60))

    rows = [(k, text(letters), lang) for k in range(600) for lang, letters in [(("aa", "abcde"), ("bb", "vwxyz"))[k % 2]]]
    junk = [(600 + k, text("abcdefghijklmnopqrstuvwxyz0123456789"), "aa") for k in range(16)]
    models = languages.fit_languages(spark.createDataFrame(rows + junk, "doc_id long, text string, lang string"))
    assert models.predict([text("fghij") for _ in range(20)] + [text("клмно")])["rejected"].all()
    assert not models.predict([row[1] for row in rows])["rejected"].any()
