"""Formats conversations with templates, and marks which characters a model is to learn.

A template is text with `{{ value }}` and the tags `{% for x in y %}`, `{% if condition %}`,
`{% else %}` and `{% generation %}`, each but else closed by an `end` tag of its name. What stands
within `generation` is marked for training. Expressions can read given values and their
fields, compare, combine and join them, and pass them through a filter (`value | escape`).
Nothing else can be written, so a template cannot call or reach anything.

Templates are parsed into a tree, parts without variables are computed once, and the rest
becomes nested Python functions that write each conversation.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings with a meaning for a model, or for this template, that a text must not contain as such.
CONTROL_STRINGS = ["<|", "<s>", "</s>", "[INST]", "[/INST]"]
SPECIAL = re.compile("|".join(map(re.escape, ["\\", *CONTROL_STRINGS])))
TURNS_TEMPLATE = (
    "{% for m in messages %}<|{{ m.role | escape }}|>\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
FORMATTED = "struct<text: string, learned: array<struct<start: int, end: int>>>"


def escape(text: str) -> str:
    """Breaks up control strings with a backslash after their first character, and doubles
    backslashes. Role names end at `|>`, so that is broken up as well."""
    broken = SPECIAL.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)
    return broken.replace("|>", "|\\>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS = {"escape": escape, "upper": str.upper, "lower": str.lower, "trim": str.strip}
COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class TemplateError(ValueError):
    """The template holds something that the language doesn't have."""


@dataclass
class Output:
    """What a template has written: parts, their total length, and the spans to learn."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    learned: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Constant:
    value: object

    def __call__(self, scope: dict) -> object:
        return self.value


Value = Callable[[dict], object]
Step = Callable[[dict, Output], None]


def applied(function: Callable, *parts: Value) -> Value:
    """A function of other values, computed right away if all of them are constants."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(function(*(p.value for p in parts)))
    return lambda scope: function(*(p(scope) for p in parts))


def expression(node: ast.expr) -> Value:
    match node:
        case ast.Constant(value=str() | int() | None as value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda scope: scope[name]
        case ast.Attribute(value=inner, attr=name):
            of = expression(inner)
            return lambda scope: of(scope)[name]
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return applied(FILTERS[name], expression(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return applied(operator.add, expression(left), expression(right))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARISONS:
            return applied(COMPARISONS[type(op)], expression(left), expression(right))
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            return applied(operator.not_, expression(inner))
        case ast.BoolOp(op=op, values=values):
            several = all if isinstance(op, ast.And) else any
            return applied(lambda *found: several(found), *map(expression, values))
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def parsed(source: str) -> Value:
    try:
        return expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def write_constant(text: str) -> Step:
    return lambda scope, out: out.write(text)


def sequence(steps: list[Step | str]) -> Step:
    """All steps in turn; constant texts that follow one another are written as one."""
    joined: list[Step | str] = []
    for step in steps:
        if isinstance(step, str) and joined and isinstance(joined[-1], str):
            joined[-1] += step
        elif step != "":
            joined.append(step)
    ready = [write_constant(s) if isinstance(s, str) else s for s in joined]

    def run(scope: dict, out: Output) -> None:
        for step in ready:
            step(scope, out)

    return run


def loop(name: str, items: Value, body: Step) -> Step:
    def run(scope: dict, out: Output) -> None:
        for item in items(scope):
            body({**scope, name: item}, out)

    return run


def learn(body: Step) -> Step:
    def run(scope: dict, out: Output) -> None:
        start = out.length
        body(scope, out)
        out.learned.append((start, out.length))

    return run


def compile_template(source: str) -> Callable[[dict], Output]:
    """A function that writes the template with the given values."""
    pieces, at = [], 0
    for m in TAG.finditer(source):
        pieces += [("text", source[at : m.start()]), ("value", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    pieces.append(("text", source[at:]))
    pieces.reverse()

    def block(*ends: str) -> tuple[Step, str]:
        """The steps up to one of the closing tags, and which it was."""
        steps: list[Step | str] = []
        while pieces:
            kind, content = pieces.pop()
            if kind == "text":
                steps.append(content)
            elif kind == "value":
                value = parsed(content)
                steps.append(str(value.value) if isinstance(value, Constant) else lambda scope, out, v=value: out.write(str(v(scope))))
            elif content in ends:
                return sequence(steps), content
            elif content == "generation":
                steps.append(learn(block("endgeneration")[0]))
            elif m := re.fullmatch(r"for (\w+) in (.+)", content, re.DOTALL):
                steps.append(loop(m[1], parsed(m[2]), block("endfor")[0]))
            elif content.startswith("if "):
                test = parsed(content[3:])
                then, end = block("else", "endif")
                other = block("endif")[0] if end == "else" else sequence([])
                if isinstance(test, Constant):
                    steps.append(then if test.value else other)
                else:
                    steps.append(lambda scope, out, t=test, a=then, b=other: (a if t(scope) else b)(scope, out))
            else:
                raise TemplateError(f"unknown or misplaced tag: {content}")
        if ends:
            raise TemplateError(f"missing tag: {ends[-1]}")
        return sequence(steps), ""

    program = block()[0]

    def render(values: dict) -> Output:
        out = Output()
        program(values, out)
        return out

    return render


def formatted(messages: Column, template: str = TURNS_TEMPLATE) -> Column:
    """messages: an array of structs with role and text. The formatted text, and the spans of
    it to learn. Null roles and texts are empty."""
    compile_template(template)  # mistakes show here, not in a task

    @F.pandas_udf(FORMATTED)
    def render(conversations: pd.Series) -> pd.DataFrame:
        write, rows = compile_template(template), []
        for turns in conversations:
            out = write({"messages": [{"role": t["role"] or "", "text": t["text"] or ""} for t in turns]})
            rows.append(("".join(out.parts), [{"start": a, "end": b} for a, b in out.learned]))
        return pd.DataFrame(rows, columns=["text", "learned"])

    return render(messages)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts that TURNS_TEMPLATE has written."""
    return [(unescape(role), unescape(said)) for role, said in TURN.findall(text)]


def format_conversations(turns: DataFrame, template: str = TURNS_TEMPLATE) -> DataFrame:
    """conv_id, text and learned of every conversation. turns: conv_id, turn, role and text.

    Turns follow their number, repeated numbers their role and text; a repeated row is a turn
    of its own. Rows with a null conv_id form one conversation. A conversation becomes one
    value, so it has to fit into a task's memory, as any training example does."""
    turn = F.struct("turn", "role", "text")
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages"))
    return grouped.select("conv_id", formatted(F.col("messages"), template).alias("f")).select("conv_id", "f.*")
