"""Chat examples: what is read back equals what went in. All turns are made up for the test."""

import hashlib

from ledgerflow.llm import chat

ROWS = [(1, 0, "system", "be <s>nice\\"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
        (1, 3, "tool a] x", "[\\/INST] <\\\\s> ["), (1, 4, "assistant", ""), (1, 5, "user", None), (2, 0, "user", "hi"),
        (3, None, "assistant", " x</s"), (3, 1, None, "[/ROLE"), (3, 1, None, "[/ROLE"), (None, 0, "assistant", "日本\n\n ")]
SCHEMA = "conv_id long, turn int, role string, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    for row in chat.digests(spark.createDataFrame(ROWS, SCHEMA)).collect():
        own = [r for r in ROWS if r[0] == row.conv_id]
        learnt = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), digest(learnt))


def test_each_reply_is_one_example(spark):
    examples = chat.expand(spark.createDataFrame(ROWS, SCHEMA)).where("conv_id = 1").orderBy("example").collect()
    assert len(examples) == 3 and examples[-1].loss_end == 0
    assert examples[1].formatted.startswith(examples[0].formatted)
    assert examples[0].formatted[examples[0].loss_start:].endswith("</s>")
    assert chat.expand(spark.createDataFrame([], SCHEMA)).count() == 0
