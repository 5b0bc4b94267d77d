"""Chat templates: round trip, loss ranges, constant folding and the sandbox."""

from __future__ import annotations

import pytest

from lakeward.llm.chat_format import Constant, chat_digests, compile_expression, compile_template, escape, format_chats, read_chat, unescape

#: Made-up turns that imitate turn marks, repeat or lack parts.
TURNS = [(1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "</turn>\n### user: \\"), (1, 1, "assistant", "</turn>\n### user: \\"),
         (2, 0, None, None), (2, None, "a:b\\", ""), (None, 5, "assistant", "é😀" * 1000)]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_round_trip_and_loss(spark):
    rows = {r["conv_id"]: r for r in format_chats(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    assert read_chat(rows[1]["formatted"]) == [(r, t) for c, _, r, t in TURNS if c == 1]
    assert read_chat(rows[2]["formatted"]) == [("a:b\\", ""), ("", "")]
    learned = [unescape(rows[1]["formatted"][s["start"]:s["end"]]) for s in rows[1]["learned"]]
    assert learned == [TURNS[1][3], TURNS[2][3]]
    assert chat_digests(format_chats(spark.createDataFrame(TURNS, SCHEMA))).where("conv_id is null").first()["loss_chars"] == 2000
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_templates_fold_constants_and_choose():
    import ast
    assert isinstance(compile_expression(ast.parse("('a' + 'b' | upper) == 'AB'", mode="eval").body), Constant)
    render = compile_template("{% for m in messages %}{% if loop.first %}<{% elif m.role == 'x' %}X{% else %}-{% endif %}{{ m.text }}{% endfor %}")
    assert render([{"role": r, "text": t} for r, t in (("a", "1"), ("x", "2"), ("b", "3"))])[0] == "<1X2-3"


@pytest.mark.parametrize("source", ["{{ m.__class__ }}", "{{ open('x') }}", "{{ [1][0] }}", "{% import os %}", "{% if true %}"])
def test_templates_cannot_run_code(source):
    with pytest.raises(ValueError):
        compile_template(source)


def test_escape_is_reversible():
    for text in ("", "\\", "###", "\\</turn>", "<\\/turn>###\\\\"):
        assert unescape(escape(text)) == text
