"""Formatting chats of many layouts for training.

Records arrive as JSON in whatever layout their source uses. The nested field paths of a record
are hashed to a fingerprint, and the fingerprint selects a declarative mapping that turns the
record into canonical turns ``(role, text)``. A template then marks the turns and escapes its own
control strings inside texts, so that the formatted text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstash.llm.literals import literal_table

TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """How records of one shape become turns.

    ``examples`` are JSON records whose field paths are those of the layout; values don't
    matter. ``turns`` is a SQL expression over the variant column ``record``.
    """

    name: str
    examples: tuple[str, ...]
    turns: str


def _text(field: str) -> str:
    return f"coalesce(variant_get(record, '$.{field}', 'string'), '')"


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


def _pair(prompt: str, answer: str) -> Layout:
    return Layout(f"{prompt}_{answer}", (f'{{"{prompt}": 1, "{answer}": 1}}',),
                  f"array({_turn("'user'", _text(prompt))}, {_turn("'assistant'", _text(answer))})")


LAYOUTS = (
    Layout("turn", ('{"role": 1, "text": 1}',), f"array({_turn(_text('role'), _text('text'))})"),
    Layout("messages", ('{"messages": [{"role": 1, "content": 1}]}', '{"messages": []}', '{"messages": null}'),
           "transform(variant_get(record, '$.messages', 'array<struct<role string, content string>>'), "
           f"m -> {_turn("coalesce(m.role, '')", "coalesce(m.content, '')")})"),
    Layout("conversations", ('{"conversations": [{"from": 1, "value": 1}]}', '{"conversations": []}'),
           "transform(variant_get(record, '$.conversations', 'array<struct<`from` string, value string>>'), "
           f"m -> {_turn("CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE coalesce(m.`from`, '') END",
                         "coalesce(m.value, '')")})"),
    Layout("instruction_input", ('{"instruction": 1, "input": 1, "output": 1}',),
           f"array({_turn("'user'", f"concat_ws('\\n\\n', {_text('instruction')}, nullif({_text('input')}, ''))")}, "
           f"{_turn("'assistant'", _text('output'))})"),
    _pair("instruction", "output"), _pair("prompt", "completion"), _pair("prompt", "response"), _pair("question", "answer"),
)

#: The JSON parser refuses longer strings than 20 million characters unless told otherwise.
LONG_STRINGS = {"maxStringLen": str(2 ** 31 - 1)}

#: The types of single values in the schema of a variant; a field path is the same whatever it holds.
VALUE_TYPE = r"(?<=: |<|^)(?:[A-Z_]+(?:\([0-9, ]+\))?)(?=[,>]|$)"


def layout_fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a variant, whatever the order and types of fields."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), VALUE_TYPE, "_"))


def canonical_turns(records: DataFrame, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn: the other columns of ``records`` and ``layout, position, role, text``.

    A null role or text becomes an empty one. A record that is null, no JSON or of an unknown
    shape, or that has no turns, gives one row with a null position; its ``layout`` is null unless
    the shape is known. So does a record of more than 128 MiB, the most that a variant holds.
    Columns of the added names are replaced.
    """
    examples = [{"name": x.name, "example": e} for x in layouts for e in x.examples]
    known = literal_table(records.sparkSession, examples, "name string, example string")
    prints = known.select("name", layout_fingerprint(F.parse_json("example")).alias("print")).collect()
    added = ("layout", "position", "role", "text")
    others = [records[c] for c in records.columns if c not in (*added, record_col)]
    parsed = records.select(F.struct(F.lit(0).alias("_"), *others).alias("other"),
                            F.from_json(records[record_col], "variant", LONG_STRINGS).alias("record"))
    parsed = parsed.withColumn("print", layout_fingerprint(F.col("record")))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        fits = F.col("print").isin([p["print"] for p in prints if p["name"] == layout.name])
        name = F.when(fits, layout.name).otherwise(name)
        turns = F.when(fits, F.expr(layout.turns)).otherwise(turns)
    rows = parsed.select("other", name.alias("layout"), F.posexplode_outer(turns).alias("position", "turn"))
    return rows.select("other.*", "layout", "position", "turn.role", "turn.text").drop("_")


@dataclass(frozen=True)
class Template:
    """Marks a turn as ``start role line-feed text stop``.

    ``control`` matches every control string after its first character, which is one of
    ``openers``; neither occurs inside the rest. A backslash put behind the first character
    breaks a control string in a text, and texts that already have some there get one more.
    """

    start: str = "<s>"
    stop: str = "</s>"
    openers: str = r"[<\[]"
    control: str = r"(?:/?s>|/?INST\])"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self.openers})(\\*+{self.control})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self.openers})\\(\\*+{self.control})", "$1$2")


def format_turns(turns: DataFrame, template: Template = Template(), learn_role: str = "assistant") -> DataFrame:
    """Replace ``role`` and ``text`` by ``formatted, loss_start, loss_chars``.

    The formatted text of a chat is that of its turns end to end; it is kept by turn, so a chat of
    any length spreads over rows. The loss mask covers ``loss_chars`` characters from
    ``loss_start`` (from 0) of a turn: the text of the role to learn, and nothing of others.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))  # leaves no line feed or control string
    head = F.concat(F.lit(template.start), role, F.lit("\n"))
    text = template.escape(F.coalesce("text", F.lit("")))
    learned = F.coalesce(F.col("role") == learn_role, F.lit(False))
    return turns.withColumns({
        "formatted": F.concat(head, text, F.lit(template.stop)), "loss_start": F.length(head),
        "loss_chars": F.when(learned, F.length(text)).otherwise(0)}).drop("role", "text")


def read_turns(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read ``role`` and ``text`` back from formatted turns, and ``loss_text`` under the mask."""
    head = F.substring_index("formatted", "\n", 1)
    text = F.expr("substring(formatted, length(substring_index(formatted, '\\n', 1)) + 2)")
    text = F.left(text, F.length(text) - len(template.stop))
    masked = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_chars"))
    return formatted.withColumns({
        "role": F.url_decode(F.substring(head, len(template.start) + 1, 1 << 30)),
        "text": template.unescape(text), "loss_text": template.unescape(masked)})
