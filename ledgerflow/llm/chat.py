"""Training examples from conversations: every assistant turn with all that came before it.

Template: ``[INST] text [/INST]`` for users, `` text</s>`` for the assistant, and
``[ROLE name] text [/ROLE]`` for all others. Where a text holds one of these control strings, a
backslash after its first character tells it apart; texts that have such backslashes get one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(?=/?(?:INST\]|ROLE[ \]]|s>))"
TURN = r"(?s)\[INST\] (.*?) \[/INST\]| (.*?)</s>|\[ROLE ([^\]]*)\] (.*?) \[/ROLE\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + CONTROL, "$1$2")


def render(turn: Column) -> Column:
    text = escape(turn["text"])
    return (F.when(turn["role"] == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
            .when(turn["role"] == "assistant", F.concat(F.lit(" "), text, F.lit("</s>")))
            .otherwise(F.concat(F.lit("[ROLE "), F.url_encode(turn["role"]), F.lit("] "), text, F.lit(" [/ROLE]"))))


def expand(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``example`` (from 0), ``formatted``, ``loss_start``, ``loss_end``.

    Only the characters from ``loss_start`` up to ``loss_end``, the reply, are to be learnt. Turns after the last
    reply come in one more row with nothing to learn. Turns are ordered by number, then role and text; nulls first.
    Null roles and texts are empty; repeated turns stay. The output is as long as its contexts are together.
    """
    turns = conversations.select(F.col(conv_id).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("turn"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda k: (F.get("turns", k - 1)["role"] == "assistant") | (k == last))
    examples = whole.select("conv_id", F.transform("turns", render).alias("parts"), F.transform("turns", lambda t: t["role"]).alias("roles"),
                            F.posexplode(ends).alias("example", "end"))
    before = F.length(F.array_join(F.slice("parts", F.lit(1), F.col("end") - 1), ""))
    formatted = F.array_join(F.slice("parts", F.lit(1), F.col("end")), "")
    reply = F.get("roles", F.col("end") - 1) == "assistant"
    return examples.select("conv_id", "example", formatted.alias("formatted"), F.when(reply, before + 1).otherwise(0).alias("loss_start"),
                           F.when(reply, F.length(formatted) - 4).otherwise(0).alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    found = [F.regexp_extract_all(formatted, F.lit(TURN), F.lit(k)) for k in range(5)]
    pieces = F.arrays_zip(*[x.alias(n) for x, n in zip(found, ("all", "user", "assistant", "role", "other"))])

    def turn(t: Column) -> Column:
        user, assistant = t["all"].startswith("[INST] "), t["all"].startswith(" ")
        return F.struct(F.when(user, "user").when(assistant, "assistant").otherwise(F.url_decode(t["role"])).alias("role"),
                        unescape(F.when(user, t["user"]).when(assistant, t["assistant"]).otherwise(t["other"])).alias("text"))
    return F.transform(pieces, turn)


def digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from the examples of each conversation, to check that nothing was lost.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_sha256`` all text to be learnt.
    """
    examples = expand(conversations)
    learnt = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    found = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("last"), F.sort_array(F.collect_list(F.struct("example", learnt.alias("text")))).alias("learnt"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    found = found.select("conv_id", read_turns(F.col("last")).alias("turns"), F.array_join("learnt.text", "").alias("learnt"), "formatted_chars")
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
