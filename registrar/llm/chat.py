r"""Chat formatting whose output reads back as exactly the turns that went in.

The grammar of a conversation is ``<|im_start|>role\ntext<|im_end|>\n`` per
turn.  A turn is first rendered as it is and read back by the grammar's parser.
If that does not return the same turn, because the text or the role holds
control strings or something that looks escaped, the turn is rendered escaped:
every ``<|`` gets a backslash inside, and every ``<\|`` one more.  Escaped text
holds no control string and loses one backslash when read, so it always returns
identical.  Everything here is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>\n"
#: Characters in which a conversation is cut, so that reading a span does not start at its beginning.
BLOCK_CHARS = 1 << 16


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line: percent signs, line feeds and ``<`` as percent codes."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``.

    A turn ends at its first ``<|im_end|>``.
    """
    def turn(piece: Column) -> Column:
        inner = F.substring_index(piece, END.rstrip(), 1)
        role = F.substring_index(inner, "\n", 1)
        written = F.substr(inner, F.length(role) + 2)
        return F.struct(unescape_role(role).alias("role"), unescape_text(written).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``, from rows of ``conv_id, turn, role, text``.

    A span holds the number of its turn in the output and the range of
    characters of `formatted` that a model learns from: the texts of the role
    `learn_from`, as written.  Turns stand in the order of ``turn`` (NULL
    first), then of role and text; repeated rows are repeated turns.  NULL
    roles and texts are empty, and rows with a NULL ``conv_id`` are one
    conversation.  Other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("plain", render_turn(F.col("role"), F.col("text")))
    rows = rows.withColumn("read", parse_turns(F.col("plain")))
    returned = ((F.size("read") == 1) & (F.col("read")[0]["role"] == F.col("role"))
                & (F.col("read")[0]["text"] == F.col("text")))
    rows = rows.select(
        "conv_id", "turn", "role", "text",
        F.when(returned, F.col("plain")).otherwise(render_turn(escape_role(F.col("role")), escape_text(F.col("text")))).alias("piece"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select("conv_id", "role", "piece", F.row_number().over(order).alias("number"),
                         F.coalesce(F.sum(F.length("piece").cast("long")).over(before), F.lit(0)).alias("at"))
    head = F.length(F.substring_index("piece", "\n", 1)) + 1
    span = F.struct(F.col("number").alias("turn"), (F.col("at") + head).alias("start"),
                    (F.col("at") + F.length("piece") - len(END)).alias("end"))
    grouped = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("number", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learn_from, span))).alias("loss_spans"))
    return grouped.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, learned`` from formatted conversations: the turns, and each text under the loss mask.

    The mask decides alone: each span is cut out of `formatted` and unescaped,
    whatever turn it covers.  A span that starts behind the end is NULL.
    """
    count = F.floor(F.length("formatted") / BLOCK_CHARS).cast("int")
    block = F.transform(F.sequence(F.lit(0), count),
                        lambda i: F.substr("formatted", i * BLOCK_CHARS + 1, F.lit(BLOCK_CHARS)))
    read = formatted.select("conv_id", "formatted", "loss_spans", parse_turns(F.col("formatted")).alias("turns"),
                            block.alias("blocks"))

    def under(span: Column) -> Column:
        first, last = (F.floor(span[end] / BLOCK_CHARS).cast("int") for end in ("start", "end"))
        around = F.array_join(F.slice("blocks", first + 1, last - first + 1), "")
        text = F.substr(around, (span["start"] - first * BLOCK_CHARS + 1).cast("int"), (span["end"] - span["start"]).cast("int"))
        return F.when(first < F.size("blocks"), unescape_text(text))

    return read.select("conv_id", "formatted", "turns", F.transform("loss_spans", under).alias("learned"))
