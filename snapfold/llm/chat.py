"""Conversations as training text, by a template, with the parts to learn from marked.

A template is text with ``{{ value }}`` and these blocks, each closed by ``{% end %}``::

    {% for message in messages %}   {% if message.role == "user" %}   {% else %}
    {% generation %}                what stands inside is to be learned

A value is a sum (``+``) of strings in quotes and names such as ``message.text``, and may
end in ``| escape``.  ``==`` and ``!=`` compare two values.  Nothing else exists: no
calls, no attributes of Python objects and no code, so a template cannot reach
anything but the conversation.

The template is parsed into a tree once, constant parts are folded, and the tree
becomes nested Python closures, which render one conversation after another.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.tables import runs

#: Marks each turn with its role and its end.
TURNS = ('{% for message in messages %}### {{ message.role | escape }}: '
         '{% if message.role == "assistant" %}{% generation %}{{ message.text | escape }}{% end %}'
         '{% else %}{{ message.text | escape }}{% end %}</turn>\n{% end %}')

_PIECE = re.compile(r"({{.*?}}|{%.*?%})", re.S)
_TOKEN = re.compile(r'\s*("[^"]*"|[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)?|\+|==|!=|\|)')

# Texts may hold what the template uses as marks: a turn starts with "#" and ends with "<".
# A colon ends the role.
_ESCAPES = {"\\": "\\\\", "#": "\\h", "<": "\\l", ":": "\\c"}
_PLAIN = {code[1]: char for char, code in _ESCAPES.items()}


def escape(text: str) -> str:
    """The text without any ``#``, ``<`` or colon, so that no mark can appear in it."""
    return re.sub(r"[\\#<:]", lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    """Undoes :func:`escape`."""
    return re.sub(r"\\(.)", lambda m: _PLAIN[m[1]], text)


class _Output:
    """Rendered parts, and the ranges in code points that a generation block covers."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.learned: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _value(source: str):
    """A string if the expression is constant, else a function of the names in scope."""
    tokens, at = [], 0
    source = source.strip()
    while at < len(source):
        match = _TOKEN.match(source, at)
        if not match:
            raise ValueError(f"cannot read {source!r}")
        tokens.append(match[1])
        at = match.end()
    escaped = tokens[-2:] == ["|", "escape"]
    tokens = tokens[:-2] if escaped else tokens
    if not tokens or len(tokens) % 2 == 0 or any(t != "+" for t in tokens[1::2]):
        raise ValueError(f"cannot read {source!r}")
    terms = []
    for token in tokens[::2]:
        if token[0] == '"':
            terms.append(token[1:-1])
        elif "." in token:
            name, field = token.split(".")
            terms.append(lambda scope, name=name, field=field: scope[name][field])
        else:
            raise ValueError(f"{token!r} in {source!r} is not a field such as message.text")
    finish = escape if escaped else str
    if all(isinstance(t, str) for t in terms):
        return finish("".join(terms))
    return lambda scope: finish("".join(t if isinstance(t, str) else t(scope) for t in terms))


def _condition(source: str):
    """A boolean if both sides are constant, else a function of the names in scope."""
    match = re.fullmatch(r"(.*?)(==|!=)(.*)", source, re.S)
    if not match:
        raise ValueError(f"{source!r} compares nothing")
    left, equal, right = _value(match[1]), match[2] == "==", _value(match[3])
    if isinstance(left, str) and isinstance(right, str):
        return (left == right) == equal

    def holds(scope) -> bool:
        a, b = (x if isinstance(x, str) else x(scope) for x in (left, right))
        return (a == b) == equal

    return holds


def _parse(pieces: list[str], ends: tuple[str, ...]) -> tuple[list, str]:
    """Nodes up to a closing tag, and that tag.  Neighbouring constants become one."""
    nodes: list = []

    def constant(text: str) -> None:
        if nodes and isinstance(nodes[-1], str):
            nodes[-1] += text
        elif text:
            nodes.append(text)

    while pieces:
        piece = pieces.pop(0)
        if piece.startswith("{{"):
            value = _value(piece[2:-2])
            constant(value) if isinstance(value, str) else nodes.append(("value", value))
        elif not piece.startswith("{%"):
            constant(piece)
        else:
            tag = piece[2:-2].strip()
            loop = re.fullmatch(r"for (\w+) in (\w+)", tag)
            if tag in ends:
                return nodes, tag
            if loop:
                nodes.append(("for", loop[1], loop[2], _parse(pieces, ("end",))[0]))
            elif tag == "generation":
                nodes.append(("generation", _parse(pieces, ("end",))[0]))
            elif tag.startswith("if "):
                test = _condition(tag[3:])
                then, closing = _parse(pieces, ("else", "end"))
                other = _parse(pieces, ("end",))[0] if closing == "else" else []
                if not isinstance(test, bool):
                    nodes.append(("if", test, then, other))
                    continue
                for node in then if test else other:
                    constant(node) if isinstance(node, str) else nodes.append(node)
            else:
                raise ValueError(f"unknown or misplaced tag {piece!r}")
    if ends:
        raise ValueError("a block is not closed")
    return nodes, ""


def _closure(nodes: list) -> Callable[[dict, _Output], None]:
    """A function that renders the nodes one after another."""
    steps = [_step(node) for node in nodes]

    def render(scope: dict, out: _Output) -> None:
        for step in steps:
            step(scope, out)

    return render


def _step(node) -> Callable[[dict, _Output], None]:
    if isinstance(node, str):
        return lambda scope, out: out.add(node)
    if node[0] == "value":
        return lambda scope, out: out.add(node[1](scope))
    if node[0] == "if":
        test, then, other = node[1], _closure(node[2]), _closure(node[3])
        return lambda scope, out: (then if test(scope) else other)(scope, out)
    body = _closure(node[-1])
    if node[0] == "for":
        def loop(scope: dict, out: _Output) -> None:
            for item in scope[node[2]]:
                body({**scope, node[1]: item}, out)

        return loop

    def generation(scope: dict, out: _Output) -> None:
        start = out.length
        body(scope, out)
        out.learned.append((start, out.length))

    return generation


def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from a conversation's messages to its text and the ranges to learn.

    Raises ValueError for anything that the template language does not have.
    """
    render = _closure(_parse(_PIECE.split(template), ())[0])

    def formatted(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        render({"messages": messages}, out)
        return "".join(out.parts), out.learned

    return formatted


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``learned``.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.  ``learned`` lists the
    ranges in ``formatted`` that a model is to learn, in code points, end exclusive.
    Turns come in order of ``turn``, then role, then text; repeated rows are repeated
    turns.  Null roles and texts count as empty.  Rows without a ``conv_id`` belong to
    no conversation and are left out.  One conversation must fit in a row.
    """
    compile_template(template)                # a faulty template fails here, not in a task
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", *texts)
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(span))])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatted = compile_template(template)
        for messages in runs(batches, "conv_id"):
            text, learned = formatted(messages.select(["role", "text"]).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [messages["conv_id"][:1].combine_chunks(), pa.array([text]),
                 pa.array([[{"start": a, "end": b} for a, b in learned]], pa.list_(span))], schema=schema)

    return rows.mapInArrow(render, "conv_id long, formatted string, learned array<struct<start:long,end:long>>")


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns and learned texts back from text formatted by ``TURNS``.

    Returns ``conv_id``, ``turns`` (an array of role and text), ``learned_texts`` and
    ``formatted_chars``, the length in code points.
    """
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    names = ["conv_id", "turns", "learned_texts", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, turns, learned = batch.column("formatted").to_pylist(), [], []
            for text, ranges in zip(texts, batch.column("learned").to_pylist()):
                found = re.findall(r"### ([^:]*): ([^<]*)</turn>\n", text)
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in found])
                learned.append([unescape(text[r["start"]:r["end"]]) for r in ranges])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, pa.list_(turn)),
                 pa.array(learned, pa.list_(pa.string())), pa.array([len(t) for t in texts], pa.int64())],
                names=names)

    return formatted.select("conv_id", "formatted", "learned").mapInArrow(
        read, "conv_id long, turns array<struct<role:string,text:string>>, learned_texts array<string>, "
              "formatted_chars long")
