"""Reply trees whose messages were stored more than once."""

from ticklake.llm import chat


def test_repeated_messages_count_once(spark):
    # Made-up turns of one chain, every row present twice, one of them with another text.
    rows = [(1, i, i - 1 if i > 1 else None, "user" if i % 2 else "assistant", f"turn {i}") for i in range(1, 9)] * 2
    rows.append((1, 3, 2, "user", "turn 3, edited"))
    found = chat.format_trees(spark.createDataFrame(rows, "tree bigint, message bigint, parent bigint, role string, text string"), branches=None)
    (row,) = found.select(chat.read_turns(found["formatted"]).alias("turns")).collect()
    assert [turn["text"] for turn in row["turns"]] == [f"turn {i}" for i in range(1, 9)]
