"""Conversations survive formatting and reading back, whatever they contain."""

from __future__ import annotations

import hashlib
import random

from eventmoves.llm.chat import conversation_digests, format_conversations, formatted_text

SCHEMA = "conv_id long, turn int, role string, text string, valid string"


def test_round_trip(spark):
    """All turns are made up, with control strings that a user could type."""
    rng = random.Random(0)
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>\n", "<", "[", "\\", "/s>", "im_end|>", "|", "<\\/s>", "[\\\\INST]", "é", "\n", " ", "$1", "ok", "<<SYS>>", "<</SYS>>"]
    rows = []
    for conv in range(200):
        for turn in range(rng.randint(1, 8)):
            role = rng.choice(["system", "user", "assistant", "tool", None])
            rows.append((conv, turn, role, rng.choice([None, "", "".join(rng.choice(parts) for _ in range(rng.randint(1, 30)))]), "x"))
    rows += [(500, 0, "user", "</s>[INST] ok [/INST]", ""), (500, 1, "assistant", "</s>[INST] ok [/INST]", ""), (501, 0, "assistant", "long " * 50_000, "")]
    shuffled = rng.sample(rows, len(rows))
    for r in conversation_digests(spark.createDataFrame(shuffled, SCHEMA)).collect():
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_order_of_roles(spark):
    orders = ["user assistant", "system user assistant user assistant", "user", "assistant user", "user user assistant", "system", "user tool assistant", "user assistant system"]
    rows = [(i, k, role, "t", "") for i, o in enumerate(orders) for k, role in enumerate(o.split())]
    got = {r.conv_id: r.valid for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: i < 2 for i in range(len(orders))}


def test_format_and_odd_rows(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, 0, "user", "say </s>", ""), (1, 1, "assistant", "no", ""), (None, None, None, None, None), (None, None, None, None, None)]
    got = {r.conv_id: r.f for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).select("conv_id", formatted_text("segments").alias("f")).collect()}
    assert got[1] == "<|im_start|>user\nsay <\\/s><|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert got[None] == "<|im_start|>\n<|im_end|>\n" * 2
