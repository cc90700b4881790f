import itertools

from clickloom.llm.chats import MARKERS, escape, format_chats, read_chats, unescape


def test_escaping_is_reversible_and_leaves_no_control_string():
    # Made-up texts from pieces of control strings.
    parts = ["<", "|", "\\", "s>", "/s>", "[", "INST]", "<|end|>", "<<SYS>>", "x"]
    for n in range(1, 5):
        for chosen in itertools.product(parts, repeat=n):
            text = "".join(chosen)
            escaped = escape(text)
            assert unescape(escaped) == text
            assert not any(c in escaped for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_round_trip_with_odd_rows(spark):
    # Made-up chat turns.
    turns = [
        (1, 1, "assistant", "<|end|> </s>[INST] ok [/INST]"), (1, 0, "user", "hi <|turn|>"), (1, 2, "assistant", ""), (1, 3, "assistant", "é 🙂"),
        (2, 0, None, None), (2, 0, None, None), (None, 5, "tool", "x"), (3, None, "assistant", "a  b"), (3, 0, "system", "y"),
    ]
    rows = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id bigint, turn bigint, role string, text string, turns string")
    formatted = format_chats(rows)
    got = {r.conv_id: r for r in read_chats(formatted).collect()}
    assert {k: [(t.role, t.text) for t in r.turns] for k, r in got.items()} == {
        1: [("user", "hi <|turn|>"), ("assistant", "<|end|> </s>[INST] ok [/INST]"), ("assistant", ""), ("assistant", "é 🙂")],
        2: [("", ""), ("", "")],
        None: [("tool", "x")],
        3: [("assistant", "a  b"), ("system", "y")],
    }
    assert {k: r.loss_text for k, r in got.items()} == {1: "<|end|> </s>[INST] ok [/INST]é 🙂", 2: "", None: "", 3: "a  b"}
    for r in formatted.collect():
        assert len(r.input_ids) == len(r.loss_mask)
        assert all(r.text.count(m) == len(got[r.conv_id].turns) for m in MARKERS)


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
