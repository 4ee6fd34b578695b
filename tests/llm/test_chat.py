"""Round trips of made-up conversations through the chat format."""

from newslens.llm import chat

# Made-up turns: control strings, escapes, blanks at the edges and odd roles.
TURNS = [
    (1, 0, "user", "Hi <|endoftext|> there"),
    (1, 1, "assistant", "  leading, <\\|endoftext|> and <\\\\|endoftext|> trailing \n"),
    (1, 2, "assistant", ""),
    (1, 3, "assistant", "é你😀" * 50),
    (2, 1, None, None),
    (2, 0, "assi<|endoftext|>stant", "</s>[INST] ok [/INST]"),
    (3, None, "assistant", "'s it"),
    (3, None, "assistant", "'s it"),
]


def test_turns_and_loss_text_are_read_back(spark):
    rows = [(*t, "x") for t in TURNS]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string")
    for r in chat.format_conversations(turns).collect():
        mine = sorted(((t or 0), role or "", text or "") for c, t, role, text in TURNS if c == r["conv_id"])
        assert chat.read_turns(r["formatted"]) == [t[1:] for t in mine]
        loss = [chat.unescape(r["formatted"][s["start"] : s["end"]]) for s in r["loss_spans"]]
        assert loss == [text for _, role, text in mine if role == "assistant" and text]
        assert len(r["ids"]) == len(r["loss_mask"]) and any(r["loss_mask"]) == bool(loss)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.format_conversations(turns)).count() == 0
