r"""Conversations as training text that can be parsed back without loss.

The grammar of a formatted conversation is a row of turns:

    turn = "[INST] " role " [/INST]" text "</s>"

where role and text hold none of the control strings ``<s> </s> [INST]
[/INST]``. Each turn is rendered as it is, parsed again and compared with its
source. Where they differ, because the text holds control strings or looks like
escaped ones, its content is escaped: every such string gets one more backslash
after its first character (``</s>`` becomes ``<\/s>``, and that ``<\\/s>``),
which the parser takes off. One round always suffices.

The loss mask marks the assistant's texts, as spans within turns. Everything is
DataFrame expressions; a turn is rendered before conversations are gathered.

Defined cases: a null role or text is empty. Rows are put in the order of turn,
role and text, nulls first; repeated rows are repeated turns. A null
conversation id is a conversation. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"</?s>|\[/?INST\]"
LEARNED = "assistant"
_ESCAPABLE = r"(<|\[)(\\*)(/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(/?s>|/?INST\])"
_TURN = r"(?s)^\[INST\] (.*?) \[/INST\](.*)</s>$"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("[INST] "), role, F.lit(" [/INST]"), text, F.lit("</s>"))


def parse_turn(turn: Column) -> tuple[Column, Column]:
    """Role and text of one rendered turn."""
    return unescape(F.regexp_extract(turn, _TURN, 1)), unescape(F.regexp_extract(turn, _TURN, 2))


def format_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss``.

    ``loss`` has a span for each learned text: the turn's place, and the text's
    start and length in code points within the rendered turn.
    """
    turns = rows.select(
        F.col(conversation), F.col(turn).alias("__turn"),
        F.coalesce(F.col(role), F.lit("")).alias("__role"), F.coalesce(F.col(text), F.lit("")).alias("__text"),
    ).withColumn("__plain", render(F.col("__role"), F.col("__text")))
    again_role, again_text = parse_turn(F.col("__plain"))
    same = (
        (F.regexp_count("__plain", F.lit(CONTROL)) == 3)
        & (again_role == F.col("__role")) & (again_text == F.col("__text"))
    )
    turns = turns.withColumn("__same", same).select(
        conversation,
        F.struct(
            "__turn", "__role", "__text",
            F.when(F.col("__same"), F.col("__plain"))
            .otherwise(render(escape(F.col("__role")), escape(F.col("__text")))).alias("turn"),
        ).alias("row"),
    ).select(
        conversation,
        F.struct(
            "row.__turn", "row.__role", "row.__text", "row.turn",
            F.length(F.regexp_extract("row.turn", r"(?s)^(\[INST\] .*? \[/INST\])", 1)).alias("start"),
        ).alias("row"),
    )
    ordered = turns.groupBy(conversation).agg(F.sort_array(F.collect_list("row")).alias("turns"))
    spans = F.filter(
        F.transform("turns", lambda t, i: F.when(t["__role"] == LEARNED, F.struct(
            i.alias("turn"), t["start"].alias("start"), (F.length(t["turn"]) - t["start"] - 4).alias("length")))),
        lambda s: s.isNotNull(),
    )
    return ordered.select(
        conversation, F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), spans.alias("loss")
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text of each turn) and ``learned`` (the texts under the loss mask)."""

    def parsed(turn: Column) -> Column:
        role, text = parse_turn(turn)
        return F.struct(role.alias("role"), text.alias("text"))

    return (
        formatted.withColumn("__turns", F.filter(F.split("formatted", "(?<=</s>)"), lambda t: t != ""))
        .withColumn("turns", F.transform("__turns", parsed))
        .withColumn("learned", F.transform(
            "loss", lambda s: unescape(F.substring(F.get("__turns", s["turn"]), s["start"] + 1, s["length"]))))
        .drop("__turns")
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back and sum up what was read."""
    back = parse_conversations(format_conversations(rows)).withColumn("__learned", F.array_join("learned", ""))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("__learned").cast("long").alias("loss_chars"), F.sha2("__learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
