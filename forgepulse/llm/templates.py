"""Chat template compiler: parses source into a syntax tree, folds constants and emits Python closures.

The syntax resembles Jinja::

    {{ bos }}{% for message in messages %}[{{ message.role }}]
    {% if message.role == 'assistant' %}{% generation %}{{ message.content }}{% endgeneration %}
    {% else %}{{ trim(message.content) }}{% endif %}{% endfor %}

It supports ``if``/``elif``/``else``, ``generation`` blocks that mark the text to train on, ``{# #}``
comments, and ``-`` inside a tag to trim adjacent whitespace. A single top-level loop iterates over the
messages. The only variables in its body are the current message and ``loop``, so any slice of a
conversation can be rendered independently.

Templates are sandboxed by construction: every name is resolved at compile time, only allowlisted
operations are available, template text is never executed as Python, and the message loop is the only
form of iteration.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


class LoopContext(NamedTuple):
    """The values available to the loop body for one message."""

    role: str
    content: str
    index0: int
    length: int


LOOP_FIELDS = {
    "index0": operator.attrgetter("index0"),
    "length": operator.attrgetter("length"),
    "index": lambda ctx: ctx.index0 + 1,
    "first": lambda ctx: ctx.index0 == 0,
    "last": lambda ctx: ctx.index0 + 1 == ctx.length,
}
MESSAGE_FIELDS = {name: operator.attrgetter(name) for name in ("role", "content")}
FUNCTIONS = {"trim": str.strip, "length": len, "string": str}
OPERATIONS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda left, right: left in right,
    ast.NotIn: lambda left, right: left not in right,
}

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)

Scope = Mapping[str, Mapping[str, Callable[[LoopContext], Any]]]


@dataclass(frozen=True)
class Node:
    """A syntax tree node.

    Expression kinds are ``constant``, ``variable``, ``apply`` and ``choose``. Statement kinds are ``write``,
    ``sequence``, ``generation``, ``loop`` and ``choose``. The children of ``choose`` are (test, then, else).
    """

    kind: str
    children: tuple[Node, ...] = ()
    value: Any = None


def _constant_node(value: Any) -> Node:
    return Node("constant", value=value)


def _text_node(text: str) -> Node:
    return Node("write", (_constant_node(text),))


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Yield (keyword, argument) tokens. Literal text uses the keyword ``(text)``, and output tags ``(output)``."""
    parts = ["", *_TAG.split(source), ""]
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}.")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "(text)", text.rstrip() if tag[2:3] == "-" else text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "(output)", content
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", content, re.DOTALL).groups()


class _Parser:
    def __init__(self, source: str, constants: Mapping[str, str | int | bool]):
        self._tokens = _tokens(source)
        self._constants = constants

    def block(
        self, scope: Scope, end_tags: Sequence[str] = ()
    ) -> tuple[Node, str, str]:
        """Parse statements up to one of ``end_tags`` and return them with that tag's keyword and argument."""
        statements = []
        for keyword, argument in self._tokens:
            if keyword in end_tags:
                return Node("sequence", tuple(statements)), keyword, argument
            statements.append(
                self._statement(keyword, argument, scope, at_top=not end_tags)
            )
        if end_tags:
            raise TemplateError(f"The template ends before {end_tags[-1]!r}.")
        return Node("sequence", tuple(statements)), "", ""

    def _statement(
        self, keyword: str, argument: str, scope: Scope, at_top: bool = False
    ) -> Node:
        match keyword:
            case "(text)":
                return _text_node(argument)
            case "(output)":
                return Node("write", (self._expression(argument, scope),))
            case "generation":
                return Node("generation", self.block(scope, ["endgeneration"])[:1])
            case "if":
                then_branch, end_tag, condition = self.block(
                    scope, ["elif", "else", "endif"]
                )
                if end_tag == "elif":
                    else_branch = self._statement("if", condition, scope)
                else:
                    else_branch = (
                        self.block(scope, ["endif"])[0]
                        if end_tag == "else"
                        else Node("sequence")
                    )
                return Node(
                    "choose",
                    (self._expression(argument, scope), then_branch, else_branch),
                )
            case "for" if at_top and (
                header := re.fullmatch(r"(\w+)\s+in\s+messages", argument)
            ):
                return Node(
                    "loop",
                    self.block(
                        {header[1]: MESSAGE_FIELDS, "loop": LOOP_FIELDS}, ["endfor"]
                    )[:1],
                )
        raise TemplateError(f"'{keyword} {argument}' is not allowed here.")

    def _expression(self, source: str, scope: Scope) -> Node:
        try:
            return self._lower(ast.parse(f"({source})", mode="eval").body, scope)
        except SyntaxError as error:
            raise TemplateError(f"{source!r} is not an expression.") from error

    def _lower(self, node: ast.expr, scope: Scope) -> Node:
        """Convert a Python AST expression to a template node, rejecting unsupported syntax."""

        def build_node(
            kind: str, operands: Sequence[ast.expr], value: Any = None
        ) -> Node:
            return Node(
                kind, tuple(self._lower(operand, scope) for operand in operands), value
            )

        match node:
            case ast.Constant(str() | int() as value):
                return _constant_node(value)
            case ast.Name(name) if name in self._constants:
                return _constant_node(self._constants[name])
            case ast.Attribute(ast.Name(variable), name) | ast.Subscript(
                ast.Name(variable), ast.Constant(name)
            ):
                if name in scope.get(variable, ()):
                    return Node("variable", value=scope[variable][name])
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in OPERATIONS
            ):
                return build_node("apply", [left, right], OPERATIONS[type(op)])
            case ast.UnaryOp(ast.Not(), operand):
                return build_node("apply", [operand], OPERATIONS[ast.Not])
            case ast.Call(ast.Name(name), [operand], []) if name in FUNCTIONS:
                return build_node("apply", [operand], FUNCTIONS[name])
            case ast.List(items) | ast.Tuple(items):
                return build_node("apply", items, lambda *values: values)
            case ast.IfExp(test, then_branch, else_branch):
                return build_node("choose", [test, then_branch, else_branch])
            case ast.BoolOp(op, [first, *others]):
                rest = ast.BoolOp(op, others) if others[1:] else others[0]
                return build_node(
                    "choose",
                    (
                        [first, rest, first]
                        if isinstance(op, ast.And)
                        else [first, first, rest]
                    ),
                )
        raise TemplateError(f"{ast.unparse(node)!r} is not allowed here.")


def parse(source: str, constants: Mapping[str, str | int | bool]) -> Node:
    """Parse a template into a syntax tree, inlining its named constants."""
    return _Parser(source, {"true": True, "false": False, **constants}).block({})[0]


def _get_constant_text(node: Node) -> str | None:
    is_constant = node.kind == "write" and node.children[0].kind == "constant"
    return str(node.children[0].value) if is_constant else None


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent text nodes."""
    children = tuple(map(fold, node.children))
    if node.kind == "apply" and all(child.kind == "constant" for child in children):
        try:
            return _constant_node(node.value(*(child.value for child in children)))
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(f"A constant expression fails: {error}.") from error
    if node.kind == "choose" and children[0].kind == "constant":
        return children[1] if children[0].value else children[2]
    if node.kind != "sequence":
        return Node(node.kind, children, node.value)
    statements: list[Node] = []
    for child in children:
        for statement in child.children if child.kind == "sequence" else [child]:
            if (
                statements
                and _get_constant_text(statements[-1])
                and _get_constant_text(statement)
            ):
                statements[-1] = _text_node(
                    _get_constant_text(statements[-1]) + _get_constant_text(statement)
                )
            elif _get_constant_text(statement) != "":
                statements.append(statement)
    return Node("sequence", tuple(statements))


@dataclass
class RenderBuffer:
    """Rendered text, with the start and end offsets of each generation block in code points."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


Closure = Callable[[LoopContext | None, RenderBuffer], Any]


def compile_node(node: Node) -> Closure:
    """Compile a node into a closure that evaluates it in a loop context and writes to a render buffer."""
    value = node.value
    children = [compile_node(child) for child in node.children]

    def render_output(ctx: LoopContext | None, buffer: RenderBuffer) -> None:
        buffer.pieces.append(str(children[0](ctx, buffer)))
        buffer.length += len(buffer.pieces[-1])

    def render_sequence(ctx: LoopContext | None, buffer: RenderBuffer) -> None:
        for child in children:
            child(ctx, buffer)

    def render_generation(ctx: LoopContext | None, buffer: RenderBuffer) -> None:
        start = buffer.length
        n_prior_spans = len(buffer.spans)
        children[0](ctx, buffer)
        buffer.spans[n_prior_spans:] = [(start, buffer.length)]

    closures = {
        "constant": lambda ctx, buffer: value,
        "variable": lambda ctx, buffer: value(ctx),
        "apply": lambda ctx, buffer: value(
            *[operand(ctx, buffer) for operand in children]
        ),
        "choose": lambda ctx, buffer: children[1 if children[0](ctx, buffer) else 2](
            ctx, buffer
        ),
        "write": render_output,
        "sequence": render_sequence,
        "generation": render_generation,
    }
    return closures[node.kind]


def compile_template(
    source: str, constants: Mapping[str, str | int | bool]
) -> Callable[[Sequence[tuple[str, str]], int, int], RenderBuffer]:
    """Compile a template into a function that renders a slice of a conversation.

    The function takes (role, content) pairs, the slice's start index and the conversation's length.
    Content before the loop is rendered with the first message, and content after it with the last.
    """
    statements = fold(parse(source, constants)).children
    loop_indices = [
        index for index, statement in enumerate(statements) if statement.kind == "loop"
    ]
    if len(loop_indices) != 1:
        raise TemplateError("A template needs exactly one loop over the messages.")
    sections = (
        statements[: loop_indices[0]],
        statements[loop_indices[0]].children,
        statements[loop_indices[0] + 1 :],
    )
    prefix, body, suffix = (
        compile_node(Node("sequence", section)) for section in sections
    )

    def render(
        messages: Sequence[tuple[str, str]], start_index: int, total_messages: int
    ) -> RenderBuffer:
        buffer = RenderBuffer()
        if start_index == 0:
            prefix(None, buffer)
        for index, (role, content) in enumerate(messages, start_index):
            body(LoopContext(role, content, index, total_messages), buffer)
        if start_index + len(messages) == total_messages:
            suffix(None, buffer)
        return buffer

    return render
