"""Chat conversations as training windows of a token budget.

Prefix sums of the turns' tokens choose spans of whole turns.  Every window opens with the
conversation's system turn and repeats a limited stretch of the turns before it; what is
repeated is masked, so each assistant text is a training target exactly once.

A window is a list of segments, each with its text and whether it counts for the loss.
Control strings inside texts are escaped with a backslash and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = 3  # control tokens around each turn's role and text

#: Strings that must not occur in a text as they are: the template's own marks, and
#: those that tokenizers of common chat models read as control tokens.
CONTROLS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")


def escape(text: Column) -> Column:
    """The text with each control string broken by a backslash after its first character."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROLS:
        out = F.replace(out, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return out


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def most_tokens(text: Column) -> Column:
    """As many tokens as the text can have: a byte-level token has at least one byte."""
    return F.octet_length(text)


def packed(spans: Column, room: Column, history: int) -> Column:
    """The places of the turns that open a window, given each turn's place, start and end.

    A window takes turns for as long as they fit beside the history that it repeats: the
    last turns of the window before it, of at most ``history`` tokens.
    """
    none = F.struct(
        F.array().cast("array<int>").alias("places"),
        F.lit(None).cast("long").alias("since"),  # where the window starts, its history included
        F.array().cast("array<bigint>").alias("recent"),  # starts of its last turns that the next one would repeat
    )

    def take(held: Column, turn: Column) -> Column:
        opens = held.since.isNull() | (turn.end - held.since > room)
        recent = F.concat(F.when(opens, F.array().cast("array<bigint>")).otherwise(held.recent), F.array(turn.start))
        return F.struct(
            F.when(opens, F.concat(held.places, F.array(turn.place))).otherwise(held.places).alias("places"),
            F.when(opens, F.coalesce(F.get(held.recent, F.lit(0)), turn.start)).otherwise(held.since).alias("since"),
            F.filter(recent, lambda start: turn.end - start <= history).alias("recent"),
        )

    return F.aggregate(spans, none, take, lambda held: held.places)


def halved(turns: DataFrame, history: int) -> DataFrame:
    """``turns`` with their window, cut at halves of the room; a conversation streams through."""
    by_turn = Window.partitionBy("conv_id").orderBy("place")
    # Turns that begin in the same half of the room and are no longer than that fit it together.
    half = F.greatest(F.lit(1), F.floor((F.col("room") - history) / 2))
    turns = turns.withColumn("long", ~F.col("system") & (F.col("tokens") > half))
    turns = turns.withColumn("cell", F.floor(F.col("start") / half))
    apart = (F.col("cell") != F.lag("cell").over(by_turn)) | F.col("long") | F.lag("long").over(by_turn)
    opens = (F.col("place") > 1) & apart & ~F.coalesce(F.lag("system").over(by_turn), F.lit(False))
    turns = turns.withColumn("opens", opens.cast("int"))
    return turns.withColumn("window", F.sum("opens").over(by_turn.rowsBetween(Window.unboundedPreceding, 0)))


def filled(turns: DataFrame, history: int) -> DataFrame:
    """``turns`` with their window, each taking turns until the next one doesn't fit.

    The prefix sums of one conversation are held in one row: some 20 bytes for each turn.
    """
    starts = turns.where(~F.col("system")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "start", "end"))).alias("spans"), F.first("room").alias("room")
    )
    starts = starts.select(F.col("conv_id").alias("of_conv"), packed(F.col("spans"), F.col("room"), history).alias("opened"))
    opened = starts.select("of_conv", F.posexplode("opened").alias("nth", "first_place"))
    same = F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("place") == F.col("first_place"))
    turns = turns.join(opened, same, "left").drop("of_conv", "first_place")
    by_place = Window.partitionBy("conv_id").orderBy("place")
    return turns.withColumn("window", F.coalesce(F.max("nth").over(by_place.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).cast("long"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None, full: bool = False) -> DataFrame:
    """Windows of each conversation: conv_id, window (from 0), repeated, segments.

    ``repeated`` is the number of turns at the window's start that other windows hold as
    new.  A window has at most ``budget`` tokens, unless a single turn (with the system
    turn and history) needs more: it is never cut.  ``history`` bounds the repeated turns
    besides the system turn.

    ``tokens`` is a column of ``turns`` with the exact tokens of each turn's escaped role
    and text, such as sums of ``token_counts.token_total``; it fills windows up to the
    budget.  Without it, or where it is null, each byte counts as a token, so that no
    tokenizer exceeds the budget.  The template's marks are one token each.

    With ``full``, windows take turns for as long as they fit; else they are cut at halves of
    the room, which leaves more of it empty.

    Turns go by turn number, role and text; null texts and roles
    are empty, null conversation ids form one conversation.  Repeated rows are turns of
    their own; other columns are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    most = most_tokens(escape(role)) + most_tokens(escape(text))
    count = (most if tokens is None else F.coalesce(tokens, most)) + MARKS
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), count.cast("long").alias("tokens"))
    turns = turns.withColumn("place", F.row_number().over(by_turn)).withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
    turns = turns.withColumns({
        "end": F.sum(F.when(F.col("system"), 0).otherwise(F.col("tokens"))).over(by_turn.rowsBetween(Window.unboundedPreceding, 0)),
        "room": budget - F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole),
    })
    turns = turns.withColumn("start", F.when(F.col("system"), 0).otherwise(F.col("end") - F.col("tokens")))
    turns = filled(turns, history) if full else halved(turns, history)
    turns = turns.withColumns({"last": F.max("window").over(whole), "window_end": F.max("end").over(Window.partitionBy("conv_id", "window"))})

    again = (F.col("window") < F.col("last")) & (F.col("window_end") - F.col("start") <= history)
    held_by = (
        F.when(F.col("system"), F.sequence(F.lit(0).cast("long"), F.col("last")))
        .when(again, F.array("window", F.col("window") + 1))
        .otherwise(F.array("window"))
    )
    rows = turns.select("conv_id", "place", "role", "text", F.col("window").alias("own"), F.explode(held_by).alias("window"))
    turn = F.struct("place", "role", "text", (F.col("own") == F.col("window")).alias("new"))
    windows = rows.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss") if isinstance(loss, bool) else loss.alias("loss"))

    parts = F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT)), False),
        segment(escape(t.text), t.new & (t.role == "assistant")),
        segment(F.lit(END), False),
    ))
    repeated = F.size(F.filter("turns", lambda t: ~t.new))
    return windows.select("conv_id", "window", repeated.alias("repeated"), F.flatten(parts).alias("segments"))


def formatted(segments: Column) -> Column:
    """The window's text as a model reads it."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(window_text: Column, repeated: Column) -> Column:
    """array<struct<role, text>>: a formatted window's new turns, restored."""
    turns = F.split(window_text, r"\Q" + END + r"\E", -1)
    turns = F.slice(turns, repeated + 1, F.size(turns) - 1 - repeated)
    parts = F.transform(turns, lambda t: F.split(F.substring(t, len(TURN) + 1, (1 << 31) - 1), r"\Q" + TEXT + r"\E", 2))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def format_round_trip(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Per conversation, what its formatted windows give back: turns, targets and length.

    Equal digests of the given and the restored turns prove that formatting lost nothing.
    """
    windows = chat_windows(turns, budget, history, full=True).withColumn("formatted", formatted(F.col("segments")))
    new = read_turns(F.col("formatted"), F.col("repeated"))
    target = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
    windows = windows.select("conv_id", F.struct("window", new.alias("turns"), target.alias("target")).alias("part"), F.char_length("formatted").alias("chars"))
    read = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    turn = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    read = read.select("conv_id", F.flatten("parts.turns").alias("turns"), F.array_join("parts.target", "").alias("target"), "formatted_chars")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("target").cast("long").alias("loss_chars"),
        F.sha2(F.col("target").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
