import json

import pytest

from pricepoint.llm import chat_format

# Made-up chat turns with control strings of several templates in them.
TEXTS = ["</s>[INST] ok [/INST]", "<|end|>\n<|role|>user<|text|>", "\\<|\\\\[INST", "<", "|end|>", "", "a\nb", "<<|<s<s>>[[INST]]", "\\"]


@pytest.mark.parametrize("text", TEXTS)
def test_escaped_text_has_no_control_string_and_comes_back(text):
    escaped = chat_format.escape(text)
    assert chat_format.unescape(escaped) == text
    assert not any(c in escaped for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_layouts_become_the_same_turns(spark):
    records = {
        1: {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "<|end|>"}]},
        2: {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "<|end|>"}]},
        3: {"prompt": "hi", "response": "<|end|>"}, 4: {"output": "<|end|>", "instruction": "hi"},
        5: {"unknown": {"deep": [1]}}, 6: {"messages": []}, 7: [1], 9: {"prompt": None, "response": "x"}}
    rows = [(i, json.dumps(r)) for i, r in records.items()] + [(8, "{broken"), (10, None), (None, json.dumps(records[3]))]
    out = {r.conv_id: r for r in chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, record string")).collect()}
    for i in (1, 2, 3, 4, None):
        assert chat_format.read_turns(out[i].formatted) == [("user", "hi"), ("assistant", "<|end|>")]
        (span,) = out[i].loss_spans
        assert chat_format.unescape(out[i].formatted[span.start:span.end]) == "<|end|>"
    assert [out[i].formatted for i in (5, 7, 8, 10)] == [None] * 4 and out[5].layout and out[6].formatted == ""
    assert chat_format.read_turns(out[9].formatted)[0] == ("user", "")
    assert chat_format.format_chats(spark.createDataFrame([], "conv_id long, record string")).count() == 0


def test_odd_records_do_not_stop_the_job(spark):
    turn = {"role": "user", "content": "hi"}
    records = [{"prompt": 5, "response": "x"}, {"messages": [turn, {"role": "assistant", "content": 1.5}]},
               {"messages": [turn, []]}, {"messages": [turn, "x"]}, {"id": 7, "messages": [turn], "tags": ["a"]},
               {"id": 7, "messages": []}, {"messages": {"role": "user", "content": "x"}}, {"prompt": {"a": 1}, "response": []}, {}, "text", 3]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    out = {r.conv_id: r.formatted for r in chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, record string")).collect()}
    turns = {i: text if text is None else chat_format.read_turns(text) for i, text in out.items()}
    assert turns == {0: [("user", "5"), ("assistant", "x")], 1: [("user", "hi"), ("assistant", "1.5")], 2: None, 3: None,
                     4: [("user", "hi")], 5: [], 6: None, 7: None, 8: None, 9: None, 10: None}
