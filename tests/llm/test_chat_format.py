"""Templates, and conversations read back from their formatted text."""

import hashlib
import random

import pytest

from reachkit.llm import chat_format
from reachkit.llm.chat_format import check_formatting, escape, format_conversations, line, unescape, unline
from reachkit.llm.templates import TemplateError, _parse, compile_template


def render(source, **data):
    out = []
    list(compile_template(source, {"up": str.upper})(data, lambda text, trained: out.append((text, trained))))
    return "".join(t for t, _ in out), "".join(t for t, trained in out if trained)


def test_template_language():
    turns = [{"role": "a", "text": "x"}, {"role": "b", "text": "y"}]
    loop = "{% for t in turns %}{% if loop.first %}[{% endif %}{{ t.role + ':' }}{% generation %}{{ t.text | up }}{% endgeneration %}{% if loop.last %}]{% else %},{% endif %}{% endfor %}"
    assert render(loop, turns=iter(turns)) == ("[a:X,b:Y]", "XY")
    assert render("{% if a == 'x' and not b %}1{% elif b != '' or a %}2{% else %}3{% endif %}", a="y", b="") == ("2", "")
    assert render("{{ a.__class__ }}{{ ('it\\'s' + '\\n') | up }}", a="z") == ("IT'S\n", "")
    assert _parse("a{{ 'b' + 'c' }}{% if 'x' == 'x' %}d{% endif %}{% if '' %}e{% endif %}", {}) == [("write", ("const", "abcd"))]
    for wrong in ("{% for x %}{% endfor %}", "{% if a %}", "{{ a | none }}", "{{ + }}", "{% endfor %}", "{{ a b }}", "{{ $ }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, {})


def test_escapes_are_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "|", "\\", "\n", "n", "<|im_end|>"], k=rng.randrange(9)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)
        assert unline(line(text)) == text and "<|" not in line(text) and "\n" not in line(text)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


# The turns below are made up for the test.
def test_conversations_read_back(spark, monkeypatch):
    rng = random.Random(2)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 9)):
            text = "".join(rng.choices(["<|im_end|>", "<|im_start|>assistant ", "\n", "é🙂", "<\\|", "ok"], k=rng.randrange(6)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "a\nb"]), text or None, "clash"))
    rows += [(70, None, None, None, ""), (71, 1, "assistant", "twice", ""), (71, 1, "assistant", "twice", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    got = {r.conv_id: r for r in check_formatting(frame.repartition(5)).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((t or -1, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == digest(*(f"{role}\n{text}\n" for _, role, text in turns)) and r.loss_sha256 == digest(loss)
    assert len(got) == len({r[0] for r in rows}) and check_formatting(frame.limit(0)).count() == 0
    monkeypatch.setattr(chat_format, "PART_CHARS", 40)
    parts = chat_format._parts(compile_template(chat_format.TEMPLATE, {"escape": escape, "line": line}), 1,
                               iter([{"role": "user", "text": "x" * 30}] * 5), format_schema())
    assert [p.num_rows for p in parts] == [1] * 5


def format_schema():
    import pyarrow as pa
    return pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
                      ("trained", pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))])
