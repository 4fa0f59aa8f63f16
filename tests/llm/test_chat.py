"""Formatted conversations read back as they were given."""

import hashlib
import random

from dimweave.llm.chat import END, SAYS, START, conversation_digest, format_conversations, read_turns

# Made up for the test: turns that quote control strings, in whole and in part.
PIECES = ["</s>", "[INST]", "[/INST]", "<s>", "<<SYS>>", "<</SYS>>", "<|end|>", "<|next|>", "<\\|says|>", "<\\\\/s>"]
PIECES += ["<", "|", "\\", "[", "$1", "\n", "é", "ok ", "", "|>", "s>", "INST]"]


def made_up(n=120):
    rng = random.Random(3)
    say = lambda: "".join(rng.choice(PIECES) for _ in range(rng.randrange(7)))
    roles = ["user", "assistant", "assistant", "system", "<|end|>"]
    rows = [(c, t, rng.choice(roles), say()) for c in range(n) for t in range(rng.randrange(1, 9))]
    rows += [(-1, t, r, "</s>[INST] ok [/INST]") for t, r in enumerate(("user", "assistant"))]
    rows += [(900, None, None, None), (900, 1, "assistant", None), (901, 0, "user", "x"), (901, 0, "user", "x")]
    return rows + [(902, t, "assistant", "long <s> " * 50) for t in range(3000)] + [(None, 1, "user", "no id")]


def expected(rows):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    by_id = {}
    for conv, turn, role, text in rows:
        by_id.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in by_id.items():
        turns.sort()
        learned = "".join(t for *_, role, t in turns if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        out[conv] = (len(turns), sha(told), len(learned), sha(learned))
    return out


def test_round_trip(spark):
    rows = made_up()
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 as id", "2 as segments")
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digest(df).collect()}
    assert got == expected(rows)
    for r in format_conversations(df).collect():
        assert r.formatted == "".join(s.text for s in r.segments)
        inside = [s.text for s in r.segments[1::3]]
        assert not any(c in text for text in inside for c in ("</s>", "<s>", "[INST]", "[/INST]", "<|", "SYS>>") if c != "SYS>>")


def test_neighbours_share_a_block(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    df = format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert df.first().formatted == f"{START}user{SAYS}a<|next|>b{END}{START}assistant{SAYS}c{END}"
    assert [t.text for t in df.select(read_turns(df.formatted)).first()[0]] == ["a", "b", "c"]


def test_empty_table(spark):
    assert conversation_digest(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
