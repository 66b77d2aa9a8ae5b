"""Chat turns here are made up for the tests."""

from tallyboard.llm.chats import format_chats

SCHEMA = "conv_id long, turn long, role string, text string, extra int"


def test_only_the_longest_snapshots_stay(spark):
    said = [("user", "hello"), ("assistant", "hi"), ("user", "<|im_end|> more"), (None, None)]
    rows = [(1, k, *said[k], 0) for k in range(2)]  # continued by 2 and 3
    rows += [(c, k, *said[k], 0) for c in (2, 3) for k in range(4)]  # equal
    rows += [(4, 0, "user", "hello", 0), (4, 1, "assistant", "other", 0), (4, 1, "assistant", "other", 0)]
    rows += [(5, None, "user", "hello", 0), (None, 0, "user", "nobody's", 0)]
    found = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(found) == [2, 4]
    assert (found[2].n_turns, found[2].n_equal, found[4].n_turns) == (4, 2, 2)
    assert found[4].chat == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert found[2].chat.count("<|im_end|>") == 4 and found[2].chat.endswith("<|im_start|>unknown\n<|im_end|>\n")
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
