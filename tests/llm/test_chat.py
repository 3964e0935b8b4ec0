"""Conversation templates.  All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm import chat

HIDE, SHOW = chat.escaping(chat.INSTRUCTIONS.controls)
PARTS = st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "\\", "[", "<", "]", " ", "\n", "é"])


def rendered(template: str, messages: list[dict], **known: object) -> list[tuple[str, bool]]:
    return [p for p in chat.compile_template(template, {}, **known)(messages) if p]


@given(st.lists(PARTS).map("".join))
def test_escaping_hides_and_restores(text):
    hidden = HIDE(text)
    assert not any(c in hidden for c in chat.INSTRUCTIONS.controls) and SHOW(hidden) == text


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "text", "role", ""]),
                          st.lists(PARTS).map("".join))))
def test_turns_can_be_read_back(turns):
    write = chat.compile_template(chat.INSTRUCTIONS.template, {"escape": HIDE})
    pieces = [p for p in write({"role": r, "text": t} for r, t in turns) if p]
    assert list(chat.read_turns("".join(t for t, _ in pieces))) == turns
    assert "".join(SHOW(t) for t, learnt in pieces if learnt) == "".join(t for r, t in turns if r == "assistant")


def test_template_language():
    template = ("{% for m in messages %}{% if loop.first and not m['text'] == 'a' %}^{% endif %}"
                "{{ loop.index }}{{ '<' + (m.text | trim) }}{% if loop.last %}${% else %},{% endif %}{% endfor %}"
                "{% if prompt %}{{ 'go' + '!' }}{% elif other %}x{% else %}stop{% endif %}")
    text = lambda **known: "".join(t for t, _ in rendered(template, [{"text": " a "}, {"text": "b"}], **known))
    assert text(prompt=True) == "^1<a,2<b$go!"
    assert text(prompt=False, other=False) == "^1<a,2<b$stop"


def test_known_values_are_folded():
    assert rendered("a{{ 'b' + x }}{% if x == 'c' %}d{% else %}{{ missing }}{% endif %}e", [], x="c") == [("abcde", False)]


@pytest.mark.parametrize("template", [
    "{{ open('x') }}", "{{ messages.__class__ }}", "{{ [1, 2] }}", "{{ 1 | eval }}", "{{ (lambda: 1) }}",
    "{% for m in messages %}", "{% endif %}", "{% import os %}", "{{ a b }}", "{{ 2 ** 99 }}"])
def test_anything_else_is_refused(template):
    with pytest.raises(ValueError):
        rendered(template, [{"text": "a"}])


def digests(turns: list[tuple[str, str]]) -> tuple:
    said = "".join(t for r, t in turns if r == "assistant")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(said), sha(said)


@pytest.mark.parametrize("part_chars", [1, 200, chat.PART_CHARS])
def test_conversations_in_parts(spark, part_chars):
    rows = [(i % 7 if i % 9 else None, i // 7 if i % 11 else None, ["user", "assistant", "system", None][i % 4],
             None if i % 13 == 5 else f"</s>[INST] {i} [/INST]" * (i % 5), "x") for i in range(300)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string")
    formatted = chat.format_conversations(docs, part_chars=part_chars)
    expected = {}
    for key, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(key, []).append((role or "", text or ""))
    found = {r[0]: tuple(r)[1:5] for r in chat.digest_conversations(formatted).collect()}
    assert found == {key: digests(turns) for key, turns in expected.items()}
    parts = formatted.collect()
    assert len(parts) == len({(r["conv_id"], r["part"]) for r in parts}) >= len(expected)
    assert part_chars > 1 or len(parts) > 200


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digest_conversations(chat.format_conversations(none)).count() == 0
