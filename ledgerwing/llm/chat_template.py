r"""A lossless chat template that round-trips arbitrary message text.

    <s>[ROLE]system[/ROLE]Be brief.</s>[INST]Hello[/INST]Hi!</s>

User turns are wrapped in ``[INST]`` and ``[/INST]``, assistant turns end with ``</s>``, and all
other turns are tagged with their role. A control string inside a message is escaped by inserting a
backslash after its first character, as in ``<\/s>``. One that is already escaped gets an additional
backslash. All other text is unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.llm.frames import bind

USER, ASSISTANT = "user", "assistant"

# Control strings cannot overlap: their leading characters never appear at any later position.
BEGIN, END = "<s>", "</s>"
USER_BEGIN, USER_END = "[INST]", "[/INST]"
ROLE_BEGIN, ROLE_END = "[ROLE]", "[/ROLE]"
CONTROL_STRINGS = (BEGIN, END, USER_BEGIN, USER_END, ROLE_BEGIN, ROLE_END)

_CONTROL_LOOKAHEAD = "(?={})".format(
    "|".join(
        rf"{re.escape(token[0])}\\*+{re.escape(token[1:])}" for token in CONTROL_STRINGS
    )
)


def format_turns(turns_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per conversation with ``n_turns``, ``formatted`` text and ``loss_spans``.

    ``turns_df`` must contain the key columns, ``role``, ``text`` and a ``position`` that is unique
    within each conversation. Loss spans cover the escaped assistant messages, each given as a
    zero-based ``start`` and a ``length`` in UTF-8 bytes. A null role or text is treated as empty.
    """
    role = F.coalesce("role", F.lit(""))
    role_tag = F.concat(F.lit(ROLE_BEGIN), escape(role), F.lit(ROLE_END))
    parts_df = turns_df.select(
        *keys,
        "position",
        (role == ASSISTANT).alias("is_learned"),
        F.when(role == USER, USER_BEGIN)
        .when(role == ASSISTANT, "")
        .otherwise(role_tag)
        .alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.when(role == USER, USER_END).otherwise(END).alias("tail"),
    )
    rendered = F.concat("head", "body", "tail")
    n_bytes = F.octet_length(rendered)
    start = (
        len(BEGIN)
        + F.sum(n_bytes).over(Window.partitionBy(*keys).orderBy("position"))
        - n_bytes
    )
    span = F.struct(start.alias("start"), F.octet_length("body").alias("length"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", rendered.alias("text")))
    )
    return (
        parts_df.withColumn("span", F.when(F.col("is_learned"), span))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_turns"),
            F.concat(F.lit(BEGIN), F.array_join(sorted_turns["text"], "")).alias(
                "formatted"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        def build_struct(role: Column, prefix_length: Column, suffix: str) -> Column:
            body = F.substring(
                turn, prefix_length + 1, F.length(turn) - prefix_length - len(suffix)
            )
            return F.struct(role.alias("role"), unescape(body).alias("text"))

        role_end = F.instr(turn, ROLE_END) - 1
        role_name = unescape(
            F.substring(turn, len(ROLE_BEGIN) + 1, role_end - len(ROLE_BEGIN))
        )
        user_turn = build_struct(F.lit(USER), F.lit(len(USER_BEGIN)), USER_END)
        return (
            F.when(turn.startswith(USER_BEGIN), user_turn)
            .when(
                turn.startswith(ROLE_BEGIN),
                build_struct(role_name, role_end + len(ROLE_END), END),
            )
            .otherwise(build_struct(F.lit(ASSISTANT), F.lit(0), END))
        )

    turn_pattern = (
        f"(?s)(?:^{re.escape(BEGIN)})?(.*?(?:{re.escape(END)}|{re.escape(USER_END)}))"
    )
    return F.transform(
        F.regexp_extract_all(formatted, F.lit(turn_pattern), 1), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(utf8_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                F.substring(utf8_bytes, span["start"] + 1, span["length"]).cast(
                    "string"
                )
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")

    return bind(formatted.cast("binary"), concat_spans)


def escape(text: Column) -> Column:
    """Escape every control string in the text."""
    return F.regexp_replace(text, rf"{_CONTROL_LOOKAHEAD}(.)", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, rf"{_CONTROL_LOOKAHEAD}(.)\\", "$1")
