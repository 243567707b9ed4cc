"""A small, sandboxed language for chat templates, compiled to Python closures.

::

    {{ expression }}    {# comment #}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}      exactly once, at the top level
    {% generation %} ... {% endgeneration %}            the text a model is trained to generate

Expressions support literals, the template's constants, ``+ - % == != < <= > >= in and or not``,
``a if c else b`` and the functions ``escape``, ``trim``, ``upper`` and ``lower``. Inside the loop
they can also use ``message.role``, ``message.text``, ``loop.index0``, ``loop.first`` and
``loop.last``. No other names are accessible, and template source is never executed as Python.
A ``-`` just inside a tag delimiter, as in ``{%- endif -%}``, strips the whitespace on that side.

A turn's rendered text depends only on that turn and its position, so rendering a conversation
can be split across several tasks.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Turn(NamedTuple):
    """The message and loop variables available inside the loop body."""

    role: str
    text: str
    index0: int
    first: bool
    last: bool


@dataclass
class RenderBuffer:
    """Accumulates rendered text and generation ``spans`` as (start, end) code point offsets."""

    chunks: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    def write(self, text: str) -> None:
        """Append ``text``."""
        self.chunks.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A short-circuiting conditional. A ``None`` branch evaluates to the condition's value."""

    condition: Expression
    then: Expression | None
    otherwise: Expression | None


@dataclass(frozen=True)
class Branch:
    condition: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class Generation:
    body: Block


Expression = Constant | Field | Call | Conditional
Block = tuple[Expression | Branch | Generation, ...]
Renderer = Callable[[Turn | None, RenderBuffer], None]

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_LOOP_TAG = "for message in messages"
_END_OF_TEMPLATE = "end of template"
_FIELDS = ("message.role", "message.text", "loop.index0", "loop.first", "loop.last")
_FUNCTIONS = {"trim": str.strip, "upper": str.upper, "lower": str.lower}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda dividend, divisor: int(dividend) % int(divisor),
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
    ast.Not: operator.not_,
}
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """A compiled template with ``opening``, ``turn`` (loop body) and ``closing`` renderers.

    ``escape`` doubles backslashes and inserts one after the first character of each string in
    ``controls``, so escaped text contains no control strings and ``unescape`` restores it.
    ``blocks`` is the constant-folded syntax tree. An invalid template raises ``ValueError``.
    """

    def __init__(
        self, source: str, controls: Sequence[str], **constants: str | int | bool
    ) -> None:
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError("a control string needs two characters, and no backslash")
        control_patterns = (f"(?={re.escape(control)})." for control in controls)
        unsafe_pattern = re.compile("|".join([r"\\", *control_patterns]), re.DOTALL)
        functions = {
            **_FUNCTIONS,
            "escape": lambda text: unsafe_pattern.sub(r"\g<0>\\", text),
        }
        parser = _Parser(source, {"true": True, "false": False, **constants}, functions)
        self.blocks = tuple(map(_fold_block, parser.template()))
        self.opening, self.turn, self.closing = map(_compile_block, self.blocks)


def unescape(text: str) -> str:
    """Undo a template's ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _tokenize_template(source: str) -> list[str]:
    """Split ``source`` into alternating text and tags, applying ``-`` whitespace control."""
    parts = _TAG_PATTERN.split(source)
    for index in range(1, len(parts), 2):
        opening = parts[index][:2]
        content = parts[index][2:-2]
        closing = parts[index][-2:]
        if content.startswith("-"):
            parts[index - 1] = parts[index - 1].rstrip()
        if content.endswith("-"):
            parts[index + 1] = parts[index + 1].lstrip()
        parts[index] = opening + content.removeprefix("-").removesuffix("-") + closing
    return parts


class _Parser:
    def __init__(self, source: str, constants: Mapping, functions: Mapping) -> None:
        self._parts = enumerate(_tokenize_template(source))
        self._constants = constants
        self._functions = functions
        self._in_loop = self._in_generation = False

    def template(self) -> Iterator[Block]:
        for end_tag in (_LOOP_TAG, "endfor", _END_OF_TEMPLATE):
            self._in_loop = end_tag == "endfor"
            yield self._block_up_to(end_tag)

    def _block_up_to(self, end_tag: str) -> Block:
        block, tag = self._block()
        if tag.split() != end_tag.split():
            raise ValueError(f"expected {end_tag!r} but found {tag!r}")
        return block

    def _block(self) -> tuple[Block, str]:
        """Parse a block and return its nodes together with the tag that terminated it."""
        nodes = []
        for index, part in self._parts:
            tag = part[2:-2].strip()
            if index % 2 == 0:
                nodes.append(self._text(part))
            elif part.startswith("{{"):
                nodes.append(self._expression(tag))
            elif part.startswith("{#"):
                continue
            elif tag.startswith("if "):
                nodes.append(self._branch(tag.removeprefix("if ")))
            elif tag == "generation" and not self._in_generation:
                self._in_generation = True
                nodes.append(Generation(self._block_up_to("endgeneration")))
                self._in_generation = False
            else:
                return tuple(nodes), tag
        return tuple(nodes), _END_OF_TEMPLATE

    def _branch(self, condition: str) -> Branch:
        then, tag = self._block()
        if tag.startswith("elif "):
            otherwise = (self._branch(tag.removeprefix("elif ")),)
        elif tag in ("else", "endif"):
            otherwise = self._block_up_to("endif") if tag == "else" else ()
        else:
            raise ValueError(f"expected 'endif' but found {tag!r}")
        return Branch(self._expression(condition), then, otherwise)

    def _text(self, text: str) -> Constant:
        if re.search(r"\{[{%#]", text):
            raise ValueError(f"unclosed tag in {text!r}")
        return Constant(text)

    def _expression(self, source: str) -> Expression:
        try:
            return self._allowed(ast.parse(f"({source})", mode="eval").body)
        except SyntaxError as error:
            raise ValueError(f"{source!r} is not an expression") from error

    def _allowed(self, node: ast.expr) -> Expression:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case ast.Attribute() if self._in_loop and ast.unparse(node) in _FIELDS:
                return Field(node.attr)
            case ast.Call(ast.Name(name), [argument], []) if name in self._functions:
                return self._call(self._functions[name], argument)
            case ast.List(items) | ast.Tuple(items) if items:
                return self._call(lambda *values: values, *items)
            case ast.IfExp(condition, then, otherwise):
                return Conditional(*map(self._allowed, (condition, then, otherwise)))
            case ast.BinOp(lhs, op, rhs) | ast.Compare(lhs, [op], [rhs]) if (
                type(op) in _OPERATORS
            ):
                return self._call(_OPERATORS[type(op)], lhs, rhs)
            case ast.BoolOp(op, [first, *rest]):
                rhs = self._allowed(ast.BoolOp(op, rest) if len(rest) > 1 else rest[0])
                branches = (rhs, None) if isinstance(op, ast.And) else (None, rhs)
                return Conditional(self._allowed(first), *branches)
            case ast.UnaryOp(ast.Not(), operand):
                return self._call(_OPERATORS[ast.Not], operand)
        raise ValueError(f"{ast.unparse(node)!r} is not allowed here")

    def _call(self, function: Callable, *arguments: ast.expr) -> Call:
        return Call(function, tuple(map(self._allowed, arguments)))


def _fold_constants(expression: Expression) -> Expression:
    if isinstance(expression, Conditional):
        return _fold_conditional(expression)
    if not isinstance(expression, Call):
        return expression
    arguments = tuple(map(_fold_constants, expression.arguments))
    if not all(isinstance(argument, Constant) for argument in arguments):
        return Call(expression.function, arguments)
    try:
        return Constant(
            expression.function(*(argument.value for argument in arguments))
        )
    except (TypeError, ArithmeticError) as error:
        raise ValueError(f"a constant expression has no value: {error}") from error


def _fold_conditional(node: Conditional) -> Expression:
    condition = _fold_constants(node.condition)
    if isinstance(condition, Constant):
        return _fold_constants(
            (node.then if condition.value else node.otherwise) or condition
        )
    return Conditional(
        condition,
        *(branch and _fold_constants(branch) for branch in (node.then, node.otherwise)),
    )


def _fold_block(block: Block) -> Block:
    """Fold constants, eliminate dead branches and merge adjacent literals."""
    folded: list = []
    for node in (node for original in block for node in _fold_node(original)):
        if not isinstance(node, Constant):
            folded.append(node)
        elif folded and isinstance(folded[-1], Constant):
            folded[-1] = Constant(f"{folded[-1].value}{node.value}")
        elif node.value != "":
            folded.append(node)
    return tuple(folded)


def _fold_node(node: Expression | Branch | Generation) -> Block:
    if isinstance(node, Generation):
        return (Generation(_fold_block(node.body)),)
    if not isinstance(node, Branch):
        return (_fold_constants(node),)
    condition = _fold_constants(node.condition)
    if isinstance(condition, Constant):
        return _fold_block(node.then if condition.value else node.otherwise)
    return (Branch(condition, _fold_block(node.then), _fold_block(node.otherwise)),)


def _compile_expression(expression: Expression) -> Callable[[Turn | None], object]:
    match expression:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return operator.attrgetter(name)
        case Conditional():
            return _compile_conditional(expression)
    function = expression.function
    arguments = list(map(_compile_expression, expression.arguments))
    return lambda turn: function(*[argument(turn) for argument in arguments])


def _compile_conditional(node: Conditional) -> Callable[[Turn | None], object]:
    condition = _compile_expression(node.condition)
    then, otherwise = (
        branch and _compile_expression(branch) for branch in (node.then, node.otherwise)
    )

    def evaluate(turn: Turn | None) -> object:
        value = condition(turn)
        branch = then if value else otherwise
        return branch(turn) if branch else value

    return evaluate


def _compile_block(block: Block) -> Renderer:
    renderers = list(map(_compile_node, block))

    def render(turn: Turn | None, out: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(turn, out)

    return render


def _compile_node(node: Expression | Branch | Generation) -> Renderer:
    if isinstance(node, Branch):
        condition = _compile_expression(node.condition)
        then = _compile_block(node.then)
        otherwise = _compile_block(node.otherwise)
        return lambda turn, out: (then if condition(turn) else otherwise)(turn, out)
    if isinstance(node, Generation):
        return _compile_generation(_compile_block(node.body))
    evaluate = _compile_expression(node)
    return lambda turn, out: out.write(str(evaluate(turn)))


def _compile_generation(body: Renderer) -> Renderer:
    def render(turn: Turn | None, out: RenderBuffer) -> None:
        start = out.length
        body(turn, out)
        out.spans.append((start, out.length))

    return render
