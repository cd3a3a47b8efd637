r"""Chat formatting with typed content parts and a loss mask.

A conversation becomes one string of turns, each with a header and an end mark::

    ### assistant: text</turn>

A message holds typed parts. In texts, ``\``, ``<`` and ``#`` are written ``\b``,
``\l`` and ``\h`` (in roles also ``:`` as ``\c``), so no mark can occur inside a
text and reading back is exact. An image, audio or document part leaves a
placeholder such as ``<image>``; its reference and the tokens it expands to are
listed beside the string, in the same order. The loss mask lists, by turn, the
stretches that the assistant wrote.

Null texts, parts and roles count as empty. Turns are ordered by number (null
first), then role and content; repeated turns are kept. Rows with a null conv_id
form one conversation. An empty table gives an empty result; other columns are
ignored. Only DataFrame expressions run here. A conversation is one value of the
result, so its turns meet in one row; all escaping is done before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,ref:string,units:bigint>>"
#: Tokens of one unit of an attachment: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}

_ESCAPES = {"\\": "\\b", "<": "\\l", "#": "\\h"}
_ROLE_ESCAPES = _ESCAPES | {":": "\\c"}
_OPEN, _COLON, _END = "### ", ": ", "</turn>"


def escape(text: Column, codes: dict[str, str] = _ESCAPES) -> Column:
    for plain, code in codes.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, codes: dict[str, str] = _ESCAPES) -> Column:
    """Every backslash of an escaped text begins a code, so the code for it must be read last."""
    for plain, code in reversed(codes.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """The parts of a message that is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))).cast(PARTS)


def _render(part: Column) -> Column:
    """What a part leaves in the string: its text, or a placeholder of its kind."""
    placeholder = F.concat(F.lit("<"), escape(F.coalesce(part["kind"], F.lit("unknown"))), F.lit(">"))
    return F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)


def _attachment(part: Column) -> Column:
    """Reference and expanded token count of a part that isn't text."""
    each = F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair])
    tokens = F.coalesce(F.try_element_at(each, F.coalesce(part["kind"], F.lit(""))), F.lit(1)) * F.coalesce(part["units"], F.lit(1))
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """Messages (conv_id, turn, role, parts) to one row per conversation.

    Returns conv_id, formatted, loss (turn from 0, start in the turn from 1 and
    length of each assistant text, in code points) and attachments.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(PARTS)), lambda p: p.isNotNull())
    role = escape(F.coalesce("role", F.lit("")), _ROLE_ESCAPES)
    turns = messages.select(
        "conv_id", "turn", role.alias("role"),
        F.concat_ws("", F.transform(parts, _render)).alias("content"),
        F.transform(F.filter(parts, lambda p: ~p["kind"].eqNullSafe("text")), _attachment).alias("attachments"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "content", "attachments"))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(_OPEN), t["role"], F.lit(_COLON), t["content"], F.lit(_END)))
    spans = F.transform("turns", lambda t, i: F.struct(
        i.alias("turn"), (F.length(t["role"]) + len(_OPEN + _COLON) + 1).alias("start"), F.length(t["content"]).alias("length"), t["role"].alias("role")))
    loss = F.transform(F.filter(spans, lambda s: s["role"] == "assistant"), lambda s: s.dropFields("role"))
    return ordered.select("conv_id", F.array_join(written, "").alias("formatted"), loss.alias("loss"),
                          F.flatten("turns.attachments").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as (role, text), unescaped; placeholders stay."""

    def turn(written: Column) -> Column:
        colon = F.instr(written, _COLON)
        return F.struct(
            unescape(F.substring(written, F.lit(len(_OPEN) + 1), colon - len(_OPEN) - 1), _ROLE_ESCAPES).alias("role"),
            unescape(F.substring(written, colon + len(_COLON), F.length(written))).alias("text"))

    return F.transform(written_turns(formatted), turn)


def written_turns(formatted: Column) -> Column:
    """The turns as they are written, without end marks."""
    return F.filter(F.split(formatted, _END), lambda t: t != "")


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    turns = written_turns(formatted)
    return unescape(F.array_join(F.transform(loss, lambda s: F.substring(F.get(turns, s["turn"]), s["start"], s["length"])), ""))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows and digest what is read back from the result."""
    done = format_conversations(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss")).alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
