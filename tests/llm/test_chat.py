import hashlib

import pytest
from pyspark.sql import functions as F

from acervo.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, text_length int"


def test_examples_mask_only_the_reply_and_round_trip(spark):
    # Made-up turns, with control strings, backslashes, nulls, a repeated row and no final reply.
    turns = [
        (1, 0, "system", "be <|brief|>"), (1, 1, "user", r"<\|im_end|> \ é" + "\n\n"), (1, 2, "assistant", "<|im_end|><|im_start|>user"),
        (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye"), (2, 0, "user", "alone"),
        (3, 0, None, "no role"), (3, 1, "assistant", "x"), (3, 1, "assistant", "x"), (None, None, "odd role\n|", "t"),
    ]
    frame = spark.createDataFrame([(*row, 0) for row in turns], SCHEMA)
    examples = chat.format_replies(frame)
    rows = {(r.conv_id, r.example): r for r in examples.collect()}
    assert {key for key in rows if key[0] == 1} == {(1, 0), (1, 1), (1, 2)}
    first = rows[1, 0]
    assert first.formatted.endswith("<|im_end|>\n") and first.formatted.count("<|im_start|>") == 3
    assert rows[1, 2].loss_length is None and rows[2, 0].loss_length is None
    digests = {r.conv_id: r for r in chat.digest_conversations(examples).collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        loss = "".join(text for role, text in own if role == "assistant")
        got = digests[conv]
        assert got.n_turns == len(own) and got.loss_chars == len(loss)
        assert got.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert digests[None].n_turns == 1
    assert chat.format_replies(frame.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "<|", r"<\|", r"<\\| <|a|>", "a < | b", "<<||", "\\"])
def test_escaped_texts_hold_no_control_string(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(chat.escape(F.col("t")).alias("e")).withColumn("u", chat.unescape(F.col("e"))).first()
    assert "<|" not in row.e and row.u == text
