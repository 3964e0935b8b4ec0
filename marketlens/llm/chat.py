"""Conversations as training text, by compiled templates.

A template is text with ``{{ value }}``, ``{% for message in messages %}``, ``{% if test %}``,
``{% elif test %}``, ``{% else %}`` and ``{% generation %}``, each block closed by its ``end``
tag.  What stands in a generation block is what a model learns to write.  Values are
literals, names, fields such as ``message.text``, comparisons, ``and``, ``or``, ``not``, ``+``
and filters such as ``message.text | escape``, which take all that stands before them unless
brackets say otherwise.  Nothing can be called, imported or reached beyond the given fields,
and loops end with their messages, so a template is safe to run.

It is parsed into a tree, known values are worked out once, and the rest becomes nested
Python functions that take messages one by one: a conversation of any length needs the
memory of one part of its text.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType)

PART_CHARS = 1 << 20


class ChatFormat(NamedTuple):
    """A template, the control strings that it writes around texts, and a pattern that
    matches one formatted turn: its groups are named for roles, or ``role`` and ``text``."""

    template: str
    controls: tuple[str, ...]
    turn: str


INSTRUCTIONS = ChatFormat(
    "{% for message in messages %}"
    "{% if message.role == 'user' %}[INST] {{ message.text | escape }} [/INST]"
    "{% elif message.role == 'assistant' %}"
    "{% generation %}{{ message.text | escape }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ message.role | escape }}[/ROLE]{{ message.text | escape }}</s>"
    "{% endif %}{% endfor %}",
    ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<text>.*?)</s>|(?P<assistant>.*?)</s>")


def escaping(controls: Iterable[str]) -> tuple[Callable[[str], str], Callable[[str], str]]:
    """Functions that hide control strings in a text and bring them back.

    A backslash goes behind the first character of a control string, or one more if there
    are some.  A first character may not occur within any control string, so that no two of
    them overlap.
    """
    ends: dict[str, list[str]] = {}
    for control in controls:
        ends.setdefault(control[:1], []).append(control[1:])
    if any(not end or "\\" in end or set(end) & set(ends) for own in ends.values() for end in own):
        raise ValueError("control strings need two characters or more, and their first only at the start")
    pattern = lambda marks: re.compile("|".join(
        re.escape(c) + marks + f"(?={'|'.join(map(re.escape, own))})" for c, own in ends.items()))
    plain, hidden = pattern(r"\\*"), pattern(r"\\+")
    return (lambda text: plain.sub(lambda m: m[0] + "\\", text),
            lambda text: hidden.sub(lambda m: m[0][:-1], text))


# -- templates ---------------------------------------------------------------------------------

class Node(NamedTuple):
    """A part of a template: ``text`` (value), ``output`` (value), ``for`` (name, value, body),
    ``if`` (list of test and body) or ``generation`` (body)."""

    kind: str
    parts: tuple


_COMPARED = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b,
             ast.NotIn: lambda a, b: a not in b}
Filters = dict[str, Callable[[str], str]]
Scope = dict[str, object]


def parse(source: str) -> list[Node]:
    """The syntax tree of a template; values stay Python expression trees."""
    tokens = [t for t in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL) if t]
    place = 0

    def value(text: str) -> ast.expr:
        try:
            return ast.parse(text.strip(), mode="eval").body
        except SyntaxError as err:
            raise ValueError(f"not a value: {text.strip()}") from err

    def body(*ends: str) -> tuple[list[Node], str]:
        """Nodes up to one of the ``ends``, which is returned too."""
        nonlocal place
        nodes: list[Node] = []
        while place < len(tokens):
            token = tokens[place]
            place += 1
            if token.startswith("{{"):
                nodes.append(Node("output", (value(token[2:-2]),)))
            elif not token.startswith("{%"):
                nodes.append(Node("text", (token,)))
            else:
                tag = token[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return nodes, tag
                if word == "for" and (loop := re.fullmatch(r"(\w+) in (.+)", rest.strip(), re.DOTALL)):
                    nodes.append(Node("for", (loop[1], value(loop[2]), body("endfor")[0])))
                elif word == "generation":
                    nodes.append(Node("generation", (body("endgeneration")[0],)))
                elif word == "if":
                    branches = []
                    while word in ("if", "elif", "else"):
                        test = ast.Constant(True) if word == "else" else value(rest)
                        own, tag = body(*(["endif"] if word == "else" else ["elif", "else", "endif"]))
                        branches.append((test, own))
                        word, _, rest = tag.partition(" ")
                    nodes.append(Node("if", (branches,)))
                else:
                    raise ValueError(f"unexpected tag: {tag}")
        if ends:
            raise ValueError(f"missing tag: {ends[-1]}")
        return nodes, ""

    return body()[0]


def _value(tree: ast.expr, known: Scope, filters: Filters) -> tuple[bool, object]:
    """(True, value) of a constant expression, else (False, function of the scope)."""
    def built(use: Callable, *trees: ast.expr) -> tuple[bool, object]:
        parts = [_value(t, known, filters) for t in trees]
        if all(constant for constant, _ in parts):
            return True, use(*(v for _, v in parts))
        readers = [(lambda scope, v=v: v) if constant else v for constant, v in parts]
        if len(readers) == 1:
            return False, lambda scope, a=readers[0]: use(a(scope))
        return False, lambda scope, a=readers[0], b=readers[1]: use(a(scope), b(scope))

    def field(of: object, name: object) -> object:
        if not isinstance(of, dict):
            raise ValueError(f"{name} is no field of a message")
        return of[name]

    match tree:
        case ast.Constant(value=str() | int() | None):
            return True, tree.value
        case ast.Name(id=name):
            return (True, known[name]) if name in known else (False, operator.itemgetter(name))
        case ast.Attribute(value=of, attr=name):
            return built(lambda a: field(a, name), of)
        case ast.Subscript(value=of, slice=name):
            return built(field, of, name)
        case ast.UnaryOp(op=ast.Not(), operand=of):
            return built(operator.not_, of)
        case ast.BinOp(op=ast.Add(), left=a, right=b):
            return built(operator.add, a, b)
        case ast.BinOp(op=ast.BitOr(), left=of, right=ast.Name(id=name)) if name in filters:
            return built(filters[name], of)
        case ast.Compare(left=a, ops=[op], comparators=[b]) if type(op) in _COMPARED:
            return built(_COMPARED[type(op)], a, b)
        case ast.BoolOp(op=op, values=[a, *more]):
            rest = more[0] if len(more) == 1 else ast.BoolOp(op=op, values=more)
            (fixed, left), (rest_fixed, right) = _value(a, known, filters), _value(rest, known, filters)
            stops = bool if isinstance(op, ast.Or) else operator.not_
            if fixed:
                return (True, left) if stops(left) else (rest_fixed, right)
            reader = (lambda scope: right) if rest_fixed else right
            return False, lambda scope: v if stops(v := left(scope)) else reader(scope)
    raise ValueError(f"not allowed in a template: {ast.unparse(tree)}")


Piece = tuple[str, bool] | None  # text and whether it is learnt; None where a turn ends
Writer = Callable[[Scope], Iterator[Piece]]


def _with_next(items: Iterable) -> Iterator[tuple[object, bool]]:
    """Each item and whether it is the last."""
    items = iter(items)
    for item in items:
        for after in items:
            yield item, False
            item = after
        yield item, True


def _writers(nodes: list[Node], known: Scope, filters: Filters, learnt: bool) -> list[str | Writer]:
    """Functions that write the nodes; fixed text, neighbours joined, stays a string."""
    out: list[str | Writer] = []

    def add(*parts: str | Writer) -> None:
        for part in parts:
            if isinstance(part, str) and out and isinstance(out[-1], str):
                out[-1] += part
            elif part != "":
                out.append(part)

    for kind, parts in nodes:
        if kind == "text":
            add(parts[0])
        elif kind == "output":
            fixed, value = _value(parts[0], known, filters)
            add(str(value) if fixed else lambda scope, value=value: iter([(str(value(scope)), learnt)]))
        elif kind == "generation":
            add(_joined(_writers(parts[0], known, filters, True), True))
        elif kind == "if":
            branches = []
            for test, body in parts[0]:
                fixed, value = _value(test, known, filters)
                if fixed and not value:
                    continue
                own = _writers(body, known, filters, learnt)
                if fixed and not branches:
                    add(*own)
                    break
                branches.append(((lambda scope: True) if fixed else value, _joined(own, learnt)))
                if fixed:
                    break
            if branches:
                add(lambda scope, branches=branches: next(
                    (write(scope) for test, write in branches if test(scope)), iter(())))
        else:
            name, source, body = parts
            fixed, items = _value(source, known, filters)
            hidden = {k: v for k, v in known.items() if k not in (name, "loop")}
            write = _joined(_writers(body, hidden, filters, learnt), learnt)

            def loop(scope: Scope, name=name, fixed=fixed, items=items, write=write) -> Iterator[Piece]:
                for i, (item, last) in enumerate(_with_next(items if fixed else items(scope))):
                    place = {"index": i + 1, "first": i == 0, "last": last}
                    yield from write({**scope, name: item, "loop": place})
                    yield None

            add(loop)
    return out


def _joined(parts: list[str | Writer], learnt: bool) -> Writer:
    def write(scope: Scope) -> Iterator[Piece]:
        for part in parts:
            if isinstance(part, str):
                yield part, learnt
            else:
                yield from part(scope)
    return write


def compile_template(source: str, filters: Filters, **known: object
                     ) -> Callable[[Iterable[dict[str, str]]], Iterator[Piece]]:
    """A function from messages to pieces of text.  ``known`` names fixed values."""
    write = _joined(_writers(parse(source), known, {"trim": str.strip, **filters}, False), False)
    return lambda messages: write({"messages": messages})


# -- conversations -----------------------------------------------------------------------------

def format_conversations(rows: DataFrame, chat: ChatFormat = INSTRUCTIONS, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         part_chars: int = PART_CHARS) -> DataFrame:
    """(id, part, formatted, learnt) of conversations whose ``rows`` are their turns.

    ``learnt`` has the start and end of each span of ``formatted`` that a model learns to
    write.  A text of over ``part_chars`` characters goes on in the next part, after a whole
    turn.  A conversation's parts lie together and in order.

    Turns go by ``turn_col``, those without a number first, equal ones by role and text, and
    repeated rows are turns of their own.  Null roles and texts are empty, and rows without
    an id form one conversation.
    """
    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
    schema = StructType([StructField(id_col, rows.schema[id_col].dataType), StructField("part", IntegerType()),
                         StructField("formatted", StringType()), StructField("learnt", ArrayType(span))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(chat.template, {"escape": escaping(chat.controls)[0]})
        kinds = None

        def turns() -> Iterator[tuple]:
            nonlocal kinds
            for batch in batches:
                kinds = batch.schema
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def table(done: list[tuple]) -> pa.RecordBatch:
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(
                zip(*done), [kinds.field(0).type, pa.int32(), pa.string(), kind])], schema.names)

        done, held = [], 0
        for key, own in groupby(turns(), key=lambda row: row[0]):
            texts, spans, size, part = [], [], 0, 0
            for piece in render({"role": role, "text": text} for _, role, text in own):
                if piece:
                    text, learnt = piece
                    if learnt and text:
                        spans.append({"start": size, "end": size + len(text)})
                    texts.append(text)
                    size += len(text)
                elif size >= part_chars:
                    yield table([*done, (key, part, "".join(texts), spans)])
                    done, held, texts, spans, size, part = [], 0, [], [], 0, part + 1
            if texts or not part:
                done.append((key, part, "".join(texts), spans))
                held += size
            if held >= part_chars:
                yield table(done)
                done, held = [], 0
        if done:
            yield table(done)

    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    ordered = (rows.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), filled(role_col).alias("role"),
                           filled(text_col).alias("text"))
               .repartition("id").sortWithinPartitions("id", "turn", "role", "text"))
    return ordered.select("id", "role", "text").mapInArrow(write, schema)


def read_turns(formatted: str, chat: ChatFormat = INSTRUCTIONS) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs of a formatted text."""
    original, place = escaping(chat.controls)[1], 0
    for turn in re.finditer(chat.turn, formatted, re.DOTALL):
        found = {k: original(v) for k, v in turn.groupdict().items() if v is not None}
        if turn.start() != place:
            break
        place = turn.end()
        yield (found["role"], found["text"]) if "role" in found else next(iter(found.items()))
    if place != len(formatted):
        raise ValueError(f"no turn at character {place}")


def digest_conversations(formatted: DataFrame, chat: ChatFormat = INSTRUCTIONS) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and SHA-256 digests.

    (id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): roles and texts,
    each followed by a line feed; and the texts to be learnt, with control strings restored.
    ``formatted`` has a conversation's parts together, as ``format_conversations`` leaves them.
    """
    id_col = formatted.columns[0]
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = StructType([formatted.schema[id_col], *(
        StructField(n, StringType() if n.endswith("sha256") else LongType()) for n in names)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        original = escaping(chat.controls)[1]
        kinds = None

        def parts() -> Iterator[tuple]:
            nonlocal kinds
            for batch in batches:
                kinds = batch.schema
                yield from zip(*(batch.column(c).to_pylist() for c in (id_col, "formatted", "learnt")))

        def table(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*done), [
                kinds.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])], schema.names)

        done = []
        for key, own in groupby(parts(), key=lambda row: row[0]):
            turns, learnt, n_turns, n_learnt, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, spans in own:
                for role, said in read_turns(text, chat):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in spans:
                    said = original(text[span["start"]:span["end"]])
                    learnt.update(said.encode())
                    n_learnt += len(said)
                size += len(text)
            done.append((key, n_turns, turns.hexdigest(), n_learnt, learnt.hexdigest(), size))
            if len(done) == 10_000:
                yield table(done)
                done = []
        if done:
            yield table(done)

    return formatted.select(id_col, "formatted", "learnt").mapInArrow(read, schema)
