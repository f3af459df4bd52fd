"""Format conversations for training, one example for each assistant reply.

An example holds all turns before a reply as context and then the reply, which
alone is trainable. Its template is::

    <|im_start|>ROLE
    TEXT<|im_end|>

Where a text contains ``<|``, a backslash is put before the bar (and one more
where some are there already), so no text can open a control string, and
``unescape`` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_replies(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, example, formatted, loss_start, loss_length`` for ``conv_id, turn, role, text``.

    Examples count from 0. The mask ``loss_start`` (from 0) and ``loss_length`` count
    characters of ``formatted``. Turns after the last reply form one more example
    with ``loss_length`` null, so that nothing of a conversation is lost; trainers
    skip it. Rows are ordered by turn, equal turns by role and text; repeated rows
    stay. A null text or role counts as empty, and rows with a null ``conv_id`` form
    one conversation. Roles are URL-encoded where they hold special characters.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    body = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    written = turns.select(
        "conv_id",
        F.struct(
            turn.alias("key"), head.alias("head"), body.alias("body"),
            F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained"),
        ).alias("turn"),
    )
    whole = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    size = F.size("turns")
    last = F.filter(
        F.sequence(F.lit(0), size - 1),
        lambda i: F.get("turns", i)["trained"] | (i == size - 1),
    )
    context = F.array_join(
        F.transform(
            F.slice("turns", F.lit(1), F.col("place")),
            lambda t: F.concat(t["head"], t["body"], F.lit(END)),
        ),
        "",
    )
    reply = F.get("turns", F.col("place"))
    return (
        whole.select("conv_id", "turns", F.posexplode(last).alias("example", "place"))
        .select("conv_id", "example", context.alias("context"), reply.alias("reply"))
        .select(
            "conv_id",
            "example",
            F.concat("context", "reply.head", "reply.body", F.lit(END)).alias("formatted"),
            F.when(F.col("reply.trained"), F.char_length("context") + F.char_length("reply.head")).alias("loss_start"),
            F.when(F.col("reply.trained"), F.char_length("reply.body")).alias("loss_length"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of an example, read back as an array of ``role, text``."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda block: block != "")
    return F.transform(
        blocks,
        lambda block: F.struct(
            F.url_decode(F.substring_index(block, "\n", 1)).alias("role"),
            unescape(
                F.substr(
                    block,
                    F.char_length(F.substring_index(block, "\n", 1)) + 2,
                    F.char_length(block) - F.char_length(F.substring_index(block, "\n", 1)) - 1 - len(END),
                )
            ).alias("text"),
        ),
    )


def digest_conversations(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples: what came through, and what is trained on."""
    trained = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    found = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.array_sort(F.collect_list(F.when(F.col("loss_length").isNotNull(), F.struct("example", trained.alias("text"))))).alias("trained"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"),
    )
    said = F.array_join(F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.col("trained.text"), "")
    return found.withColumn("turns", read_turns(F.col("longest"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
