"""Conversations that share words stay apart. All messages are made up for the test."""

from crease.llm import replies


def test_answers_go_to_the_latest_or_best_agreeing_source(spark):
    mail = [(1, "Hello"), (2, "> Hello\nHi, Ann here"), (3, "Hello"), (4, "> Hello\nHi, Bob here"),
            (5, ">> Hello\n> Hi, Bob here\nGood day"),
            (10, "Where is the key?"), (11, "> Where is the key?\nNo idea.\n\nSorry"),
            (12, "Who has the car?"), (13, "> Who has the car?\nNo idea.\n\nSorry"),
            (14, ">> Where is the key?\n> No idea.\n>\n> Sorry\nThanks"), (15, "> Sorry\nNever mind")]
    rows = spark.createDataFrame([(k, "user", text) for k, text in mail], "message_id long, role string, text string")
    found = {r["message_id"]: (r["thread_id"], r["reply_to"]) for r in replies.link_replies(rows).collect()}
    assert found == {1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (3, 4), 10: (10, None), 11: (10, 10),
                     12: (12, None), 13: (12, 12), 14: (10, 11), 15: (12, 13)}
