"""Formatted conversations parse back to their turns."""

import hashlib

from cardwise.llm.chat import conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def test_round_trip_of_marker_texts(spark):
    # Invented turns that hold the template's own markers, backslashes and line breaks.
    texts = [r"\### Assistant: </turn> ok", "<turn>a\\</turn>\\\\<turn>\\", "\n</turn>\n<turn>x\n", "", None, "é😀\\"]
    rows = [(1, k, "assistant" if k % 2 else "a\\</turn>\nb\\n", t, "clash") for k, t in enumerate(texts)]
    rows += [(2, None, None, None, None), (None, 1, "assistant", "x", None), (3, 0, "user", "same", None), (3, 0, "user", "same", None)]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    turns = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:6])
    loss = "".join(r[3] or "" for r in rows[:6] if r[2] == "assistant")
    assert got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert got[1].loss_chars == len(loss) and got[1].n_turns == 6
    assert got[2].n_turns == 1 and got[3].n_turns == 2 and got[None].loss_chars == 1


def test_plain_text_is_not_changed(spark):
    rows = spark.createDataFrame([(1, 0, "user", r"a \ b ### c", None)], SCHEMA)
    assert format_conversations(rows).first().formatted == "<turn>user\na \\ b ### c\n</turn>\n"
    assert format_conversations(rows.limit(0)).count() == 0
