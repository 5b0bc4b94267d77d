"""Chat formatting: templates compiled to Python closures.

A template is text with ``{{ expression }}`` and the blocks ``{% for x in xs %}``,
``{% if %} / {% elif %} / {% else %}`` and ``{% generation %}`` (each closed by its
``end...``). What is written inside ``generation`` is what a model learns to say. Expressions
know strings, names, fields, ``+``, comparisons, ``and / or / not`` and filters after ``|``;
anything else is refused when the template is compiled, so that a template cannot run code.

A conversation is rendered from its turns in order of turn, role and text; equal rows are
turns of their own. Null roles and texts count as empty. Rows without a conversation id
form one conversation.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS = ("{% for m in messages %}### {{ m.role | escape_role }}: "
         "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
         "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}")


def escape(text: str) -> str:
    """Put a backslash before each backslash and before the strings that mark turns."""
    return re.sub(r"\\|(?=###|</turn>)", lambda m: "\\\\" if m[0] else "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "escape_role": lambda role: escape(role).replace(":", "\\:"),
    "trim": str.strip, "upper": str.upper, "lower": str.lower, "title": str.title}
COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class Constant:
    """A compiled expression whose value is known."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __call__(self, names: dict) -> object:
        return self.value


def _folded(function: Callable, *parts: Callable) -> Callable:
    """``function`` over compiled parts; computed at once if all are constant."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(function(*[p.value for p in parts]))
    return lambda names: function(*[p(names) for p in parts])


def compile_expression(node: ast.AST) -> Callable[[dict], object]:
    match node:
        case ast.Constant(value=str() | int() | bool() | None as value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda names: names[name]
        case ast.Attribute(value=of, attr=field) if not field.startswith("_"):
            whole = compile_expression(of)
            return lambda names: whole(names)[field]
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _folded(FILTERS[name], compile_expression(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _folded(operator.add, compile_expression(left), compile_expression(right))
        case ast.Compare(left=left, ops=[kind], comparators=[right]) if type(kind) in COMPARISONS:
            return _folded(COMPARISONS[type(kind)], compile_expression(left), compile_expression(right))
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            return _folded(operator.not_, compile_expression(inner))
        case ast.BoolOp(op=kind, values=values):
            parts, all_of = [compile_expression(v) for v in values], isinstance(kind, ast.And)
            return lambda names: (all if all_of else any)(p(names) for p in parts)
    raise ValueError(f"templates cannot use: {ast.unparse(node)}")


class Output:
    """What has been written, and the ranges written inside ``generation``."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.learned: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Block = Callable[[dict, Output], None]


def _in_order(blocks: list[Block | str]) -> Block:
    """One closure for a run of blocks; neighbouring constant texts are joined first."""
    steps: list[Block | str] = []
    for block in blocks:
        if isinstance(block, str) and steps and isinstance(steps[-1], str):
            steps[-1] += block
        else:
            steps.append(block)

    def run(names: dict, out: Output) -> None:
        for step in steps:
            out.write(step) if isinstance(step, str) else step(names, out)

    return run


def _written(value: Callable) -> Block | str:
    return str(value.value) if isinstance(value, Constant) else lambda names, out: out.write(str(value(names)))


def _loop(name: str, items: Callable, body: Block) -> Block:
    def run(names: dict, out: Output) -> None:
        rows = items(names)
        for k, row in enumerate(rows):
            body({**names, name: row, "loop": {"first": k == 0, "last": k == len(rows) - 1}}, out)
    return run


def _choice(cases: list[tuple[Callable, Block]]) -> Block:
    def run(names: dict, out: Output) -> None:
        next((body for test, body in cases if test(names)), lambda *_: None)(names, out)
    return run


def _learned(body: Block) -> Block:
    def run(names: dict, out: Output) -> None:
        start = out.length
        body(names, out)
        out.learned.append((start, out.length))
    return run


def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages (dicts with role and text) to the text and its learned ranges."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)
    at = 0
    expression = lambda source: compile_expression(ast.parse(source.strip(), mode="eval").body)

    def until(*ends: str) -> tuple[Block, str]:
        nonlocal at
        blocks: list[Block | str] = []
        while at < len(pieces):
            piece, at = pieces[at], at + 1
            if piece.startswith("{{"):
                blocks.append(_written(expression(piece[2:-2])))
            elif piece.startswith("{%"):
                words = piece[2:-2].split(None, 1)
                if words[0] in ends:
                    return _in_order(blocks), " ".join(words)
                blocks.append(statement(words[0], "".join(words[1:])))
            elif piece:
                blocks.append(piece)
        if ends:
            raise ValueError(f"template lacks {ends[-1]}")
        return _in_order(blocks), ""

    def statement(word: str, rest: str) -> Block:
        if word == "for" and (loop := re.fullmatch(r"(\w+) in (.+)", rest.strip())):
            return _loop(loop[1], expression(loop[2]), until("endfor")[0])
        if word == "generation":
            return _learned(until("endgeneration")[0])
        if word == "if":
            cases, test = [], expression(rest)
            while True:
                body, end = until("elif", "else", "endif")
                cases.append((test, body))
                if end == "endif":
                    return _choice(cases)
                test = Constant(True) if end == "else" else expression(end[5:])
        raise ValueError(f"templates cannot use: {word}")

    body, _ = until()

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        body({"messages": messages}, out)
        return "".join(out.parts), out.learned

    return render


def format_chats(rows: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per conversation: conv_id, ``formatted``, and ``learned``, the ranges (start, end)
    in code points that a model is trained on."""
    blank = lambda name: F.coalesce(name, F.lit("")).alias(name)
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", blank("role"), blank("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                done = [render(turns) for turns in part.column("turns").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([d[0] for d in done], pa.string()),
                     pa.array([[{"start": a, "end": b} for a, b in d[1]] for d in done],
                              pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["conv_id", "formatted", "learned"])

    return chats.mapInArrow(run, f"conv_id {dict(rows.dtypes)['conv_id']}, formatted string, learned array<struct<start:bigint,end:bigint>>")


TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation written with ``TURNS``."""
    turns, at = [], 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, their digest, and what lies under the loss mask."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, learned in zip(batch.column("formatted").to_pylist(), batch.column("learned").to_pylist(), strict=True):
                turns, loss = read_chat(text), "".join(unescape(text[r["start"]:r["end"]]) for r in learned)
                out.append((len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), sha(loss), len(text)))
            n_turns, turns_sha, chars, loss_sha, total = zip(*out, strict=True) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(n_turns, pa.int64()), pa.array(turns_sha, pa.string()),
                 pa.array(chars, pa.int64()), pa.array(loss_sha, pa.string()), pa.array(total, pa.int64())],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long")
