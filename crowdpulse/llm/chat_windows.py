r"""Chat formatting in budgeted windows, with native expressions only.

A conversation becomes one or more training windows. The running sum of turn tokens
places each turn: the window of a turn is where its first token falls when the
conversation is laid on a grid of ``stride`` tokens, so windows hold whole turns. Each
later window starts with the system turn and with the turns that began within the last
``history`` tokens before it. Only assistant texts that a window shows for the first time
are under its loss mask.

The running sums are taken in slices of turns and shifted by the sums of earlier slices,
and a window only gathers its own turns, so a conversation of any length is spread over
many tasks.

Template of a turn::

    <|turn|>role
    text<|end|>

Inside roles and texts a backslash follows every ``<``, ``[`` and backslash. No control
string of this or another common template (``<|end|>``, ``</s>``, ``[INST]``) survives
this, and removing those backslashes gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
TURNS_PER_SLICE = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def turn_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: one for every four bytes, and four for its marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(turns: DataFrame, stride: int = 1536, history: int = 512) -> DataFrame:
    """Windows of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A window has at most ``stride`` tokens of new turns before its last turn, and
    ``history`` more of repeated ones, besides the system turn; with turns of up to
    ``stride`` tokens it stays below ``2 * stride + history``. Longer turns are kept whole.

    Returns ``conv_id, window, formatted, repeated, loss``: the text of the window, how
    many turns at its start repeat earlier ones, and the loss mask as ``start`` and
    ``length`` of spans in code points.

    Null roles and texts count as empty. Rows without a turn number come first, and rows
    with equal numbers are ordered by role and text. Repeated rows are turns of their own.
    All rows without an identifier form one conversation.
    An empty table gives no windows.
    """
    conversation = F.struct("conv_id").alias("conv_id")  # equal also where the identifier is null
    rows = turns.select(
        conversation, "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tokens", turn_tokens(F.col("text"))).withColumn("slice", F.floor(F.col("turn") / TURNS_PER_SLICE))
    rows = rows.withColumn("slice", F.coalesce("slice", F.lit(-(2**40))))
    system = turns.where("role = 'system'").groupBy(conversation).agg(
        F.min(F.struct("turn", F.coalesce("text", F.lit("")).alias("text"))).alias("system")
    )

    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy("conv_id", "slice").agg(F.sum("tokens").alias("sum")).select(
        "conv_id", "slice", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("shift")
    )
    order = Window.partitionBy("conv_id", "slice").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.withColumn("before", before).join(shifts, ["conv_id", "slice"]).withColumn("at", F.col("before") + F.col("shift"))

    window = F.floor(F.col("at") / stride)
    follows = F.floor((F.col("at") + history) / stride)
    shown = placed.select(
        "conv_id", "at", "role", "text",
        F.explode(F.when((follows > window) & (F.col("role") != "system"), F.array(window, window + 1)).otherwise(F.array(window))).alias("window"),
        window.alias("own"),
    )
    piece = F.concat(F.lit(TURN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("[n")), F.lit("\n"), escape(F.col("text")), F.lit(END))
    new = F.col("window") == F.col("own")
    masked = F.when(new & (F.col("role") == "assistant"), F.length(escape(F.col("text")))).otherwise(-1)
    gathered = (
        shown.groupBy("conv_id", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("at", piece.alias("piece"), masked.alias("masked")))).alias("turns"),
            F.sum(F.when(new, 0).otherwise(1)).alias("repeated"),
            F.sum(F.when(new, 1).otherwise(0)).alias("new"),
        )
        .where("new > 0")
        .join(system, "conv_id", "left")
    )
    system_piece = F.concat(F.lit(f"{TURN}system\n"), escape(F.col("system.text")), F.lit(END))
    opened = gathered.withColumn(
        "opening", F.when((F.col("window") > 0) & F.col("system").isNotNull(), system_piece).otherwise("")
    )
    ends = F.aggregate(
        "turns", F.array(F.length("opening")),
        lambda sums, t: F.concat(sums, F.array(F.element_at(sums, -1) + F.length(t["piece"]))),
    )
    spans = F.transform(
        "turns",
        lambda t, i: F.struct((F.get("ends", i + 1) - len(END) - t["masked"]).alias("start"), t["masked"].alias("length")),
    )
    return opened.withColumn("ends", ends).select(
        "conv_id.conv_id", "window",
        F.concat("opening", F.array_join(F.transform("turns", lambda t: t["piece"]), "")).alias("formatted"),
        (F.col("repeated") + F.when(F.col("opening") != "", 1).otherwise(0)).cast("int").alias("repeated"),
        F.filter(spans, lambda s: s["length"] >= 0).alias("loss"),
    )


def read_turns(formatted: Column, repeated: Column) -> Column:
    """The turns that a window shows for the first time, as ``array<struct<role, text>>``."""
    parts = F.split(formatted, r"<\|end\|>\n")
    own = F.slice(parts, repeated + 1, F.size(parts) - 1 - repeated)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        plain_role = F.replace(F.substring(role, len(TURN) + 1, F.length(role)), F.lit("[n"), F.lit("\n"))
        return F.struct(unescape(plain_role).alias("role"), unescape(text).alias("text"))

    return F.transform(own, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask of a window, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read whole conversations back from their windows: turn count, digests of all turns and of all text under the loss mask."""
    lines = F.transform(read_turns(F.col("formatted"), F.col("repeated")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = windows.select("conv_id", "window", F.length("formatted").alias("chars"), lines.alias("lines"), read_loss(F.col("formatted"), F.col("loss")).alias("loss"))
    joined = read.groupBy("conv_id").agg(
        F.sum(F.size("lines")).alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("window", F.array_join("lines", "").alias("turns"), "loss"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    whole = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return joined.select(
        "conv_id", "n_turns", F.sha2(whole("turns"), 256).alias("turns_sha256"),
        F.length(whole("loss")).cast("bigint").alias("loss_chars"), F.sha2(whole("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
