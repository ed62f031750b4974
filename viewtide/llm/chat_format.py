"""Chat formatting with a small, sandboxed template language.

A template is text with ``{{ expression }}`` and ``{% tag %}``.  Tags are ``for x in xs``,
``if``, ``else`` and ``generation``, each closed by its ``end...`` tag; what stands inside
``generation`` is marked as the part a model learns to write.  Expressions know names and
their fields, quoted strings, ``==``, ``!=``, ``+``, ``and``, ``or``, ``not``, parentheses
and the filter ``| escape``.  There are no calls and no attributes of Python objects.

A template is parsed into a tree, parts that never change are computed once, and the rest
becomes nested Python functions that write a conversation from start to end.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that steer a model and must not come from a text.
CONTROL = ("<turn>", "<text>", "</turn>", "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")
CHAT_TEMPLATE = (
    "{% for turn in turns %}<turn>{{ turn.role | escape }}<text>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
_ESCAPED = re.compile("|".join(f"(?={re.escape(c)})." for c in CONTROL) + r"|\\", re.DOTALL)
_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKEN = re.compile(r"\s*('[^']*'|\"[^\"]*\"|==|!=|[|+().]|\w+)")


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, and double backslashes."""
    return _ESCAPED.sub(lambda found: found.group() + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


class Constant:
    """An expression that has the same value in every conversation."""

    def __init__(self, value):
        self.value = value

    def __call__(self, scope: dict):
        return self.value


def _folded(operation: Callable, *parts: Callable) -> Callable:
    """``operation`` on the values of ``parts``, computed now if they are all constant."""
    if all(isinstance(part, Constant) for part in parts):
        return Constant(operation(*[part.value for part in parts]))
    return lambda scope: operation(*[part(scope) for part in parts])


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str):
        self.tokens, end = [], 0
        while source[end:].strip():
            found = _TOKEN.match(source, end)
            if not found:
                raise ValueError(f"unexpected text in {source!r}")
            self.tokens.append(found[1])
            end = found.end()
        self.source = source

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and (not wanted or self.tokens[0] in wanted) else None

    def whole(self) -> Callable:
        found = self.either()
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[0]!r} in {self.source!r}")
        return found

    def either(self) -> Callable:
        left = self.both()
        while self.take("or"):
            left = _folded(lambda a, b: a or b, left, self.both())
        return left

    def both(self) -> Callable:
        left = self.negated()
        while self.take("and"):
            left = _folded(lambda a, b: a and b, left, self.negated())
        return left

    def negated(self) -> Callable:
        return _folded(lambda a: not a, self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Callable:
        left = self.joined()
        while sign := self.take("==", "!="):
            left = _folded((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), left, self.joined())
        return left

    def joined(self) -> Callable:
        left = self.filtered()
        while self.take("+"):
            left = _folded(lambda a, b: a + b, left, self.filtered())
        return left

    def filtered(self) -> Callable:
        value = self.single()
        while self.take("|"):
            if self.take() != "escape":
                raise ValueError(f"unknown filter in {self.source!r}")
            value = _folded(escape, value)
        return value

    def single(self) -> Callable:
        token = self.take()
        if token == "(":
            value = self.either()
            if not self.take(")"):
                raise ValueError(f"missing ) in {self.source!r}")
            return value
        if token and token[0] in "'\"":
            return Constant(token[1:-1])
        if not token or not token.isidentifier():
            raise ValueError(f"a value is missing in {self.source!r}")
        value = lambda scope: scope[token]
        while self.take("."):
            value = _folded(lambda record, field: record[field], value, Constant(self.take()))
        return value


class Written:
    """Output in the making: its parts, its length and the spans of generated text."""

    def __init__(self):
        self.parts, self.length, self.spans = [], 0, []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _parsed(parts: list[str], closing: tuple[str, ...] = ()) -> tuple[list[tuple], str]:
    """The nodes up to a closing tag, and that tag."""
    nodes = []
    while parts:
        part = parts.pop(0)
        if part.startswith("{{"):
            nodes.append(("value", _Expression(part[2:-2]).whole()))
        elif part.startswith("{%"):
            tag = part[2:-2].strip()
            kind, _, rest = tag.partition(" ")
            if tag in closing:
                return nodes, tag
            if kind == "for" and (found := re.fullmatch(r"(\w+) in (.+)", rest)):
                nodes.append(("for", found[1], _Expression(found[2]).whole(), _parsed(parts, ("endfor",))[0]))
            elif kind == "if":
                then, end = _parsed(parts, ("else", "endif"))
                other = _parsed(parts, ("endif",))[0] if end == "else" else []
                nodes.append(("if", _Expression(rest).whole(), then, other))
            elif tag == "generation":
                nodes.append(("generation", _parsed(parts, ("endgeneration",))[0]))
            else:
                raise ValueError(f"unexpected tag {tag!r}")
        elif part:
            nodes.append(("value", Constant(part)))
    if closing:
        raise ValueError(f"missing {closing[-1]!r}")
    return nodes, ""


def _simplified(nodes: list[tuple]) -> list[tuple]:
    """Join neighbouring constants, and keep only the branch that a constant condition takes."""
    found: list[tuple] = []
    for node in nodes:
        if node[0] == "if" and isinstance(node[1], Constant):
            added = _simplified(node[2] if node[1].value else node[3])
        else:
            added = [node[:1] + tuple(_simplified(x) if isinstance(x, list) else x for x in node[1:])]
        for new in added:
            both = found and found[-1][0] == new[0] == "value" and isinstance(found[-1][1], Constant) and isinstance(new[1], Constant)
            if both:
                new = ("value", Constant(str(found.pop()[1].value) + str(new[1].value)))
            found.append(new)
    return found


def _writer(nodes: list[tuple]) -> Callable[[dict, Written], None]:
    steps = [_STEPS[kind](*rest) for kind, *rest in nodes]

    def write(scope: dict, out: Written) -> None:
        for step in steps:
            step(scope, out)

    return write


def _value(value: Callable):
    return lambda scope, out: out.add(str(value(scope)))


def _loop(name: str, values: Callable, body: list[tuple]):
    inner = _writer(body)

    def write(scope: dict, out: Written) -> None:
        for item in values(scope):
            inner({**scope, name: item}, out)

    return write


def _choice(condition: Callable, then: list[tuple], other: list[tuple]):
    yes, no = _writer(then), _writer(other)
    return lambda scope, out: (yes if condition(scope) else no)(scope, out)


def _generation(body: list[tuple]):
    inner = _writer(body)

    def write(scope: dict, out: Written) -> None:
        start = out.length
        inner(scope, out)
        out.spans.append((start, out.length))

    return write


_STEPS = {"value": _value, "for": _loop, "if": _choice, "generation": _generation}


def compile_template(template: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from the template's names to the text and its generated spans."""
    write = _writer(_simplified(_parsed(_TAG.split(template))[0]))

    def render(scope: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Written()
        write(scope, out)
        return "".join(out.parts), out.spans

    return render


def format_chats(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render every conversation as one training text.

    Takes ``conv_id``, ``turn``, ``role`` and ``text`` and returns conv_id, formatted and
    generated: the spans, in characters, that a model learns to write.  Turns are ordered by
    number, ties by role and text; a null role or text is empty.  Turns without a conv_id are
    one conversation, an empty table gives no rows, and other columns are ignored.
    Conversations stream through the tasks in order, so a task holds one of them at a time.
    """
    compile_template(template)  # a faulty template fails here, not in the tasks

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template)
        rows = (row for batch in batches for row in zip(batch["conv_id"], batch["role"], batch["text"], strict=True))
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            text, spans = render({"turns": [{"role": role, "text": said} for _, role, said in own]})
            yield pd.DataFrame({"conv_id": [conv_id], "formatted": [text], "generated": [[{"start": a, "stop": b} for a, b in spans]]})

    # Ids travel as text: pandas would turn whole numbers beside a null into rounded ones.
    filled = turns.select(F.col("conv_id").cast("string"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    chats = ordered.mapInPandas(rendered, "conv_id string, formatted string, generated array<struct<start: long, stop: long>>")
    return chats.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def read_back(chats: DataFrame) -> DataFrame:
    """Turns and generated text as the chat template's output holds them, as counts and digests.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text and line feed per turn),
    loss_chars and loss_sha256 (of all generated text, unescaped) and formatted_chars.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["generated"], strict=True):
                turns = [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]
                learnt = "".join(unescape(text[span["start"] : span["stop"]]) for span in spans)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                hashes = [sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (said, learnt)]
                rows.append((conv_id, len(turns), hashes[0], len(learnt), hashes[1], len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kinds = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    named = chats.withColumn("conv_id", F.col("conv_id").cast("string"))
    return named.mapInPandas(digests, kinds).withColumn("conv_id", F.col("conv_id").cast(chats.schema["conv_id"].dataType))
