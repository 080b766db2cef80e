"""Chat templates that look at the whole conversation."""

from railfeed.llm.chat import format_conversations, marked_turns


def test_long_conversations_are_rendered_whole(spark):
    def numbered(messages):
        # needs the first turn, and marks the first one again whenever a user speaks
        assert messages[0]["role"] == "system"
        return f"{sum(m['role'] == 'user' for m in messages):03d}" + "".join(f"|{m['text']}" for m in messages)

    # made-up turns
    roles = ["system", *["user", "assistant"] * 20]
    turns = spark.createDataFrame(
        [(1, k, role, f"t{k}") for k, role in enumerate(roles)], "conv_id long, turn long, role string, text string"
    )
    rows = sorted(format_conversations(turns, numbered).collect(), key=lambda r: r.position)
    text = ""
    for k, row in enumerate(rows):
        text = text[:row.start] + row.formatted
        assert text == numbered([{"role": r, "text": f"t{i}"} for i, r in enumerate(roles[:k + 1])])
    assert rows[39].rewritten_chars > 100


def test_restarts_change_nothing(spark):
    # made-up turns
    turns = spark.range(250).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "repeat('x', int(id % 9)) text")
    whole = format_conversations(turns, restart_after=1000).collect()
    assert format_conversations(turns).collect() == whole
    assert "".join(r.formatted for r in whole) == marked_turns([{"role": r.role, "text": "x" * (r.position % 9)} for r in whole])


def test_default_path_sees_rewritten_history(spark):
    def counted(messages):
        return f"{len(messages)}:" + "".join(f"|{m['text']}" for m in messages)

    # made-up turns
    turns = spark.createDataFrame([(1, k, "user", f"t{k}") for k in range(5)], "conv_id long, turn long, role string, text string")
    rows = format_conversations(turns, counted, restart_after=100).orderBy("position").collect()
    assert [r.formatted[:2] for r in rows] == ["1:", "2:", "3:", "4:", "5:"]
    assert [r.rewritten_chars for r in rows] == [0, 5, 8, 11, 14]
