"""All chats here are made up for the tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from daybook.llm.chat import chat_report, format_chats, joined, learned_text, read_turns

TURNS = [
    (1, 0, "user", "Hi"), (1, 2, "assistant", "How are you?"), (1, 1, "assistant", "Hello"), (1, 3, "user", None),
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", r"<\/s><\\s><s><s</s></s>"),
    (3, None, None, "a<"), (3, 0, "[x]<s>", "s>"), (3, 0, "[x]<s>", "s>"), (3, 1, "assistant", ""), (3, 2, "assistant", "é😀\n"),
    (None, 1, "assistant", "no id"), *((4, i, "assistant" if i % 5 else "user", f"{i}") for i in range(3000)),
]


def test_turns_and_learned_text_read_back(spark):
    frame = spark.createDataFrame(TURNS[::-1], "conv_id long, turn long, role string, text string").withColumn("pieces", F.lit(1))
    pieces = F.col("pieces")
    chats = format_chats(frame).select("conv_id", joined(pieces).alias("formatted"), learned_text(pieces).alias("learned"))
    got = {r.conv_id: r for r in chats.withColumn("turns", read_turns(F.col("formatted"))).collect()}
    assert got[1].formatted == "[user]<s>Hi</s>[assistant]<s>Hello<s>How are you?</s>[user]<s></s>"
    assert got[2].formatted.count("</s>") == 2
    report = {r.conv_id: r for r in chat_report(frame).collect()}
    assert set(got) == set(report) == {t[0] for t in TURNS}
    for chat in got:
        said = sorted((-1 if n is None else n, role or "", text or "") for c, n, role, text in TURNS if c == chat)
        learned = "".join(text for _, role, text in said if role == "assistant")
        assert [tuple(t) for t in got[chat].turns] == [t[1:] for t in said]
        assert got[chat].learned == learned
        whole = "".join(f"{role}\n{text}\n" for _, role, text in said)
        hashes = (sha256(whole.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest())
        assert tuple(report[chat]) == (chat, len(said), hashes[0], *hashes[1:], len(got[chat].formatted))
    assert format_chats(frame.limit(0)).collect() == []
