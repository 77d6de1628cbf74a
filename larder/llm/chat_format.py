"""Formatting conversations as training text from which every turn can be read back.

The template is ``<s>[INST] text [/INST]</s>`` for a user, ``<s>text</s>`` for an assistant and
``<s>[ROLE name] text</s>`` for any other role.  Markup counts as such wherever it stands, so to the
parser a text ends at the first of it.  Each turn is rendered plainly and parsed again; if the parser
doesn't return exactly the source, the turn's text holds something that reads as markup, and is
escaped with backslashes.  The whole text is parsed and compared once more before it is used.

Everything is written with built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

_BETWEEN = "</s><s>"
# Without the blank behind ROLE, which the template can add to a text that ends in it.
_MARKUP = ["</s>", "<s>", "[INST]", "[/INST]", "[ROLE"]


def escape(text: Column) -> Column:
    """Text in which no markup stands; ``unescape`` returns the original."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in _MARKUP:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _before(role: Column) -> Column:
    other = F.concat(F.lit("<s>[ROLE "), F.url_encode(role), F.lit("] "))
    return F.when(role == "user", "<s>[INST] ").when(role == "assistant", "<s>").otherwise(other)


def _after(role: Column) -> Column:
    return F.when(role == "user", " [/INST]</s>").otherwise("</s>")


def _parse_turn(turn: Column) -> Column:
    user = turn.startswith("[INST] ") & turn.endswith(" [/INST]") & (F.length(turn) >= 15)
    header = F.regexp_extract(turn, r"^\[ROLE ([^\]]*)\] ", 0)
    role = F.when(user, "user").when(header == "", "assistant").otherwise(F.url_decode(F.regexp_extract(turn, r"^\[ROLE ([^\]]*)\] ", 1)))
    text = F.when(user, F.substring(turn, F.lit(8), F.length(turn) - 15)).otherwise(F.substring(turn, F.length(header) + 1, F.length(turn)))
    text = reduce(lambda rest, mark: F.substring_index(rest, mark, 1), _MARKUP, text)
    return F.struct(role.alias("role"), unescape(text).alias("text"))


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation: an array of ``role`` and ``text``."""
    inner = F.substring(formatted, F.lit(4), F.length(formatted) - 7)
    return F.transform(F.split(inner, _BETWEEN, -1), _parse_turn)


def loss_text(formatted: Column, mask: Column) -> Column:
    """The text under the loss mask, without escapes."""
    return F.array_join(F.transform(mask, lambda m: unescape(F.substring(formatted, m["start"] + 1, m["length"]))), "")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted`` and ``loss_mask``.

    The mask lists ``start`` and ``length``, in characters, of each assistant text in ``formatted``.
    Turns stand in the order of ``turn_col`` (null first), equal ones in that of role and text, and
    repeated rows stay.  A null role or text counts as empty.  Rows with a null conversation form
    one conversation.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    source = F.struct("role", "text")
    plain = F.concat(_before(F.col("role")), "text", _after(F.col("role")))
    body = F.when(parse(plain) == F.array(source), F.col("text")).otherwise(escape(F.col("text")))
    rows = rows.withColumn("body", body).select(
        "conv", "turn", source.alias("source"), F.concat(_before(F.col("role")), "body", _after(F.col("role"))).alias("rendered"),
        F.length(_before(F.col("role"))).alias("lead"), F.length("body").alias("length"))
    in_order = Window.partitionBy("conv").orderBy("turn", "source")
    start = F.coalesce(F.sum(F.length("rendered")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.withColumns({"start": (start + F.col("lead")).cast("int"), "place": F.row_number().over(in_order)})
    joined = placed.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("place", "start", "length", "source", "rendered"))).alias("turns"))
    mask = F.transform(F.filter("turns", lambda t: t["source"]["role"] == "assistant"),
                       lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    whole = joined.select("conv", "turns", mask.alias("loss_mask"), F.array_join(F.col("turns.rendered"), "").alias("formatted"))
    same = parse(F.col("formatted")) == F.col("turns.source")
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation does not parse to its turns")))
    return whole.select(F.col("conv").alias(conv_col), checked.alias("formatted"), "loss_mask")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, each with a line break
    behind it), ``loss_chars`` and ``loss_sha256`` (of the text under the loss mask) and
    ``formatted_chars``.
    """
    done = format_conversations(turns).withColumns({"parsed": parse(F.col("formatted")), "loss": loss_text(F.col("formatted"), F.col("loss_mask"))})
    lines = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("parsed").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
