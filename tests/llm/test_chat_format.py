"""Chat formatting: exact round trips, and templates that rewrite or drop what they are given.

All conversations are made up for these tests, the ones that imitate a template's marks too.
"""

import pytest

from logloom.llm import chat_format

TURNS = [
    ("system", "be brief"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]"), ("user", "[\\INST] <"),
    ("assistant", ""), ("assistant", "<s>x</s>["), ("tool\n<s>", "</s"), ("", "]"), ("user", ""),
]


def spans(template, turns):
    return list(chat_format.render_incrementally(template, turns))


def test_instructions_are_read_back():
    assert chat_format.read_instructions(chat_format.instruction_template(TURNS)) == TURNS
    ((formatted, found),) = spans(chat_format.instruction_template, TURNS)
    assert [chat_format.unescape(formatted[s["text_start"] : s["text_end"]]) for s in found] == [text for _, text in TURNS]
    assert [s["start"] for s in found[1:]] == [s["end"] for s in found[:-1]] and found[-1]["end"] == len(formatted)


def test_template_that_rewrites_history_gives_several_samples():
    def short_memory(turns):
        """Thoughts are shown in the last turn only."""
        last = len(turns) - 1
        return "".join(f"{role}:{text if i == last else text.split('|')[-1]};" for i, (role, text) in enumerate(turns))

    turns = [("user", "a"), ("assistant", "hm|b"), ("user", "c"), ("assistant", "well|d")]
    samples = spans(short_memory, turns)
    assert [s for s, _ in samples] == ["user:a;assistant:hm|b;", "user:a;assistant:b;user:c;assistant:well|d;"]
    assert [[s[t["text_start"] : t["text_end"]] for t in found] for s, found in samples] == [["a", "hm|b"], ["c", "well|d"]]


def test_template_that_drops_texts():
    ((formatted, found),) = spans(lambda turns: "".join(f"<{role}>" for role, _ in turns), TURNS[:2])
    assert formatted == "<system><user>" and all(s["text_start"] == s["text_end"] == s["end"] for s in found)


@pytest.mark.parametrize("batch_chars", [1 << 22, 1])
def test_conversations(spark, monkeypatch, batch_chars):
    monkeypatch.setattr(chat_format, "BATCH_CHARS", batch_chars)
    rows = [(1, i, role, text, "x") for i, (role, text) in enumerate(TURNS)]
    rows += [(2, 1, "assistant", "b", "x"), (2, 0, "user", "a", "x"), (2, 1, "assistant", "b", "x"), (2, 1, "assistant", None, "x")]
    rows += [(None, None, None, None, None), (3, 0, "assistant", "long " * 50_000, "x")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat_format.format_chats(chats)
    read = {r.conv_id: r.b for r in formatted.select("conv_id", chat_format.read_back("formatted", "turns").alias("b")).collect()}
    said = {key: [tuple(t) for t in b.turns] for key, b in read.items()}
    assert said[1] == TURNS and said[None] == [("", "")]
    assert said[2] == [("user", "a"), ("assistant", ""), ("assistant", "b"), ("assistant", "b")]
    assert read[1].learned == TURNS[2][1] + TURNS[5][1] and read[2].learned == "bb" and read[3].learned == "long " * 50_000
    assert chat_format.format_chats(chats.limit(0)).count() == 0
