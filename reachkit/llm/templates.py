"""A small template language for chat formats, compiled to closures.

Text stands for itself. ``{{ value }}`` writes a value; ``{% for x in xs %}``, ``{% if test %}`` with ``elif``
and ``else``, and ``{% generation %}`` are closed by ``endfor``, ``endif`` and ``endgeneration``. Values are
strings in single quotes, names with dots, ``==``, ``!=``, ``not``, ``and``, ``or``, ``+`` and ``| filter``.
Names reach only the fields of the given data: a template can call nothing and see no Python object.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

Write = Callable[[str, bool], None]
Render = Callable[[dict, Write], Iterable[None]]
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_WORD = re.compile(r"\s*(?:'((?:[^'\\]|\\.)*)'|([A-Za-z_][\w.]*)|(==|!=|[|+()]))")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template can't be compiled."""


def _words(source: str) -> list[tuple[str, str]]:
    words, at, source = [], 0, source.rstrip()
    while at < len(source):
        m = _WORD.match(source, at)
        if not m:
            raise TemplateError(f"unexpected text: {source[at:]!r}")
        if m[1] is not None:
            words.append(("text", re.sub(r"\\(.)", lambda e: _ESCAPES.get(e[1], e[1]), m[1], flags=re.S)))
        else:
            words.append(("name", m[2]) if m[2] else ("mark", m[3]))
        at = m.end()
    return words


#: Binary operators from the loosest to the tightest.
_LEVELS = [{"or": lambda a, b: a or b}, {"and": lambda a, b: a and b},
           {"==": lambda a, b: a == b, "!=": lambda a, b: a != b}, {"+": lambda a, b: str(a) + str(b)}]


class _Expression:
    """Parses one expression into a tree of ``("const", value)``, ``("name", path)`` and ``("call", function, *trees)``."""

    def __init__(self, source: str, filters: Mapping[str, Callable[[str], str]]) -> None:
        self.words, self.filters = _words(source), filters
        self.tree = self.level(0)
        if self.words:
            raise TemplateError(f"unexpected {self.words[0][1]!r}")

    def take(self, *values: str) -> str | None:
        if self.words and self.words[0][0] != "text" and self.words[0][1] in values:
            return self.words.pop(0)[1]
        return None

    def level(self, k: int) -> tuple:
        if k == len(_LEVELS):
            return self.single()
        if k == 2 and self.take("not"):
            return fold(("call", lambda a: not a, self.level(k)))
        tree = self.level(k + 1)
        while name := self.take(*_LEVELS[k]):
            tree = fold(("call", _LEVELS[k][name], tree, self.level(k + 1)))
        return tree

    def single(self) -> tuple:
        if self.take("("):
            tree = self.level(0)
            if not self.take(")"):
                raise TemplateError("missing )")
        elif self.words and self.words[0][0] != "mark":
            kind, value = self.words.pop(0)
            tree = ("const", value) if kind == "text" else ("name", value.split("."))
        else:
            raise TemplateError("a value is missing")
        while self.take("|"):
            name = self.words.pop(0)[1] if self.words else ""
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            tree = fold(("call", self.filters[name], tree))
        return tree


def fold(tree: tuple) -> tuple:
    """Computes a call whose arguments are all constant."""
    if all(t[0] == "const" for t in tree[2:]):
        return ("const", tree[1](*(t[1] for t in tree[2:])))
    return tree


def _parse(source: str, filters: Mapping[str, Callable[[str], str]]) -> list[tuple]:
    """The tree of a whole template: a list of nodes, with constant text merged."""
    root: list[tuple] = []
    open_: list[tuple[str, Any, list[tuple]]] = [("", None, root)]

    def add(node: tuple) -> None:
        body = open_[-1][2]
        if node[0] == "write" and node[1][0] == "const" and body and body[-1][0] == "write" and body[-1][1][0] == "const":
            node = ("write", ("const", body.pop()[1][1] + str(node[1][1])))
        body.append(node)

    at = 0
    for m in _TAG.finditer(source):
        if m.start() > at:
            add(("write", ("const", source[at:m.start()])))
        at = m.end()
        if m[1] is not None:
            add(("write", _Expression(m[1], filters).tree))
            continue
        word, _, rest = m[2].strip().partition(" ")
        if word == "for":
            if not (loop := re.fullmatch(r"\s*(\w+)\s+in\s+([\w.]+)\s*", rest)):
                raise TemplateError(f"can't read the loop {rest!r}")
            open_.append(("for", (loop[1], loop[2].split(".")), []))
        elif word == "generation":
            open_.append(("generation", None, []))
        elif word == "if":
            open_.append(("if", [], []))
            open_.append(("case", _Expression(rest, filters).tree, []))
        elif word in ("elif", "else") and open_[-1][0] == "case":
            _, test, body = open_.pop()
            open_[-1][1].append((test, body))
            open_.append(("case", _Expression(rest, filters).tree if word == "elif" else ("const", True), []))
        elif word == "endif" and open_[-1][0] == "case":
            _, test, body = open_.pop()
            cases = [c for c in (*open_.pop()[1], (test, body)) if c[0][0] != "const" or c[0][1]]
            if cases and cases[0][0][0] == "const":  # always taken
                for node in cases[0][1]:
                    add(node)
            elif cases:
                add(("if", cases))
        elif word in ("endfor", "endgeneration") and open_[-1][0] == word[3:]:
            kind, head, body = open_.pop()
            add((kind, head, body))
        else:
            raise TemplateError(f"unexpected tag {word!r}")
    if len(open_) > 1:
        raise TemplateError(f"{open_[-1][0]} is not closed")
    if at < len(source):
        add(("write", ("const", source[at:])))
    return root


def _value(tree: tuple) -> Callable[[dict], Any]:
    if tree[0] == "const":
        return lambda data, value=tree[1]: value
    if tree[0] == "name":
        def look_up(data: Any, path: list[str] = tree[1]) -> Any:
            for field in path:
                data = data.get(field, "") if isinstance(data, Mapping) else ""
            return data
        return look_up
    function, arguments = tree[1], [_value(t) for t in tree[2:]]
    return lambda data: function(*(a(data) for a in arguments))


def _body(nodes: list[tuple], trained: bool) -> Render:
    steps = [_node(n, trained) for n in nodes]

    def run(data: dict, write: Write) -> Iterator[None]:
        for step in steps:
            yield from step(data, write)

    return run


def _node(node: tuple, trained: bool) -> Render:
    if node[0] == "write":
        value = _value(node[1])
        return lambda data, write: write(str(value(data)), trained) or ()
    if node[0] == "generation":
        return _body(node[2], True)
    if node[0] == "if":
        cases = [(_value(test), _body(body, trained)) for test, body in node[1]]
        return lambda data, write: next((body(data, write) for test, body in cases if test(data)), ())
    (name, path), body = node[1], _body(node[2], trained)
    items = _value(("name", path))

    def loop(data: dict, write: Write) -> Iterator[None]:
        left = iter(items(data) or ())
        item, first = next(left, None), True
        while item is not None:
            after = next(left, None)
            yield from body({**data, name: item, "loop": {"first": first, "last": after is None}}, write)
            yield None
            item, first = after, False

    return loop


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]]) -> Render:
    """Compiles a template to a closure ``render(data, write)``.

    ``write`` gets each piece of text and whether it stands in a generation block. The closure returns an
    iterable that renders as it is read and pauses after each pass of a loop. Loops read their items one by
    one, so data may hold iterators of any length.
    """
    return _body(_parse(source, filters), False)
