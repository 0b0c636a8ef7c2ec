"""Chat windows restore their conversations and keep their budget."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from ludex.llm import chat_windows as chat

# Made-up turns with control strings, escapes and odd roles.
TURNS = [
    (1, 0, "system", "be brief"), *[(1, i, "assistant" if i % 2 == 0 else "user", f"turn {i} " * (i % 9 + 1)) for i in range(1, 40)],
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, 0, "user", chat.TURN + chat.END), (3, 1, "assistant", "\\<\\|end|>\\"), (3, 2, "assistant", ""), (3, 3, "assistant", None),
    (4, 0, None, None), (4, 0, "a" + chat.TEXT, "x"), (4, None, "user", "tie"), (4, None, "user", "tie"),
    (5, 0, "assistant", "long " * 2_000), (5, 1, "assistant", "<"), (None, 0, "user", "nobody"),
]


def frame(spark):
    return spark.createDataFrame([(*t, 9) for t in TURNS], "conv_id long, turn long, role string, text string, window int")


def test_everything_comes_back(spark):
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        expected[conv].append((role or "", text or ""))
    rows = chat.format_round_trip(frame(spark), 80, 20).collect()
    assert len(rows) == len(expected)
    for row in rows:
        turns = expected[row.conv_id]
        target = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(target), hashlib.sha256(target.encode()).hexdigest())


def test_windows_keep_budget_system_turn_and_history(spark):
    one = frame(spark).where("conv_id = 1")
    windows = chat.chat_windows(one, 80, 20).withColumn("text", chat.formatted(F.col("segments"))).orderBy("window").collect()
    assert len(windows) > 3
    for w in windows:
        turns = [t.split(chat.TEXT) for t in w.text.split(chat.END)[:-1]]
        assert turns[0] == [chat.TURN + "system", "be brief"]
        assert sum(-(-len(text) // 4) + 3 for _, text in turns) <= 80
        assert (w.repeated > 0) == (w.window > 0)
    assert any(w.repeated > 1 for w in windows)


def test_budget_holds_for_any_tokenizer_and_exact_counts_fill_it(spark):
    # Made-up turns in Chinese, where a character can take three tokens.
    turns = [(1, i, "assistant" if i % 2 else "user", "书" * (i % 7 + 1)) for i in range(60)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")

    def lengths(size, **given):
        windows = chat.chat_windows(turns, 200, 40, **given).select(chat.formatted(F.col("segments")).alias("text")).collect()
        split = [[t[len(chat.TURN) :].split(chat.TEXT) for t in w.text.split(chat.END)[:-1]] for w in windows]
        return [sum(size(role) + size(text) + 3 for role, text in w) for w in split]

    safe = lengths(lambda s: len(s.encode()))
    exact = lengths(len, tokens=F.char_length("role") + F.char_length("text"))
    assert max(safe) <= 200 and max(exact) <= 200
    assert len(exact) < len(safe)


def test_long_conversations_fill_their_windows(spark):
    # Made-up turns of 20 to 220 bytes.
    turns = [(1, i, "assistant" if i % 2 else "user", "x" * (20 + 37 * i % 200)) for i in range(400)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, full=True).select("window", "repeated", chat.formatted(F.col("segments")).alias("text")).orderBy("window").collect()
    sizes = [len(w.text) - w.text.count(chat.END) * (len(chat.TURN + chat.TEXT + chat.END) - chat.MARKS) for w in windows]
    assert max(sizes) <= 2048 and min(sizes[:-1]) >= 0.7 * 2048
    assert windows[0].repeated == 0 and all(w.repeated for w in windows[1:])


def test_no_turns_and_no_python(spark, capsys):
    assert chat.format_round_trip(frame(spark).limit(0)).collect() == []
    chat.format_round_trip(frame(spark)).explain()
    assert "Python" not in capsys.readouterr().out
