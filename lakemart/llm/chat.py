"""Turn conversations into training windows with a loss mask, and read them back.

A window takes whole turns until the next one would exceed a token budget.
Every window after the first starts with the conversation's system turn and the
last turns of the window before, as far as the history budget allows; those
repeats are context only, so each assistant text is learned from once.  The turn
right before a window's first new one is repeated whenever both fit, however
long it is, so that an answer is not learned without its prompt.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Control strings, of
this template and of other common ones, get a backslash after their first
character inside roles and texts, which reading back removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.mixing import word_count

_CONTROL_TAIL = r"(\||/?s>|/?INST\]|<?/?SYS>>)"
_TURN, _TEXT, _END = "<|turn|>", "<|text|>", "<|end|>"
_MARK_TOKENS = 4


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets one more backslash after its first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_TAIL, "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """About how many tokens a subword tokenizer makes of ``text``: at least one a word.

    Four characters count as a token, and so do two bytes that UTF-8 needs
    beyond one a character, as scripts other than Latin take more tokens.
    """
    length = F.length(text)
    return F.greatest(word_count(text), F.ceil(length / 4 + (F.octet_length(text) - length) / 2))


def _window_starts(window_tokens: int, history_tokens: int) -> Column:
    """The windows of a conversation with turn ``sizes`` and a ``system`` turn or NULL.

    Each is a struct of its first new turn's ``number`` and of ``history``: turns
    of the window before are repeated if at least so many tokens stand before them.
    """
    system = F.coalesce(F.col("system.tokens"), F.lit(0))

    def history(done: Column, turn: Column) -> Column:
        previous = F.get("sizes", turn["number"] - 2)
        room = F.least(F.greatest(F.lit(history_tokens), previous["tokens"]), window_tokens - system - turn["tokens"])
        first = F.greatest(F.element_at(done["starts"], -1)["number"], F.when(F.col("system").isNotNull(), 2).otherwise(1),
                           turn["number"] - max(1, history_tokens // _MARK_TOKENS))
        recent = F.slice("sizes", first, F.greatest(turn["number"] - first, F.lit(0)))
        fitting = F.filter(recent, lambda t: t["before"] >= turn["before"] - room)
        return F.coalesce(F.get(fitting, F.lit(0))["before"], turn["before"])

    def add(done: Column, turn: Column) -> Column:
        start = lambda h: F.struct(turn["number"].alias("number"), h.alias("history"))
        opened = F.get(F.transform(F.array(history(done, turn)), lambda h: F.struct(
            (system + turn["before"] - h + turn["tokens"]).alias("used"), F.array_append(done["starts"], start(h)).alias("starts"))), F.lit(0))
        first = F.struct(turn["tokens"].alias("used"), F.array(start(F.lit(0).cast("long"))).alias("starts"))
        longer = F.struct((done["used"] + turn["tokens"]).alias("used"), done["starts"].alias("starts"))
        return F.when(turn["number"] == 1, first).when(done["used"] + turn["tokens"] <= window_tokens, longer).otherwise(opened)

    none = F.struct(F.lit(0).cast("long").alias("used"), F.expr("CAST(array() AS array<struct<number: int, history: bigint>>)").alias("starts"))
    return F.aggregate("sizes", none, add, lambda done: done["starts"])


def chat_windows(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", window_tokens: int = 2048, history_tokens: int = 256) -> DataFrame:
    """One row per window: ``text``, its ``loss`` spans and how many leading turns are ``repeated``.

    Turns go by number, NULL last; equal numbers by role and text.  NULL roles
    and texts are empty.  Rows with a NULL conversation form one conversation.
    Tokens are estimated, plus the turn's marks.  Loss spans are code point offsets
    of the assistant texts that are new in the window.

    A window keeps to ``window_tokens`` unless a single turn does not fit with
    the system turn; those two then are a window of their own.
    """
    clean = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("said"),
    ).withColumn("tokens", estimated_tokens(F.col("said")) + _MARK_TOKENS)
    ordered = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_last(), "role", "said")
    numbered = clean.withColumns({
        "number": F.row_number().over(ordered),
        "before": F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"),
    })
    is_system = (F.col("number") == 1) & (F.col("role") == "system")
    plans = numbered.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("number", "before", "tokens"))).alias("sizes"),
        F.max(F.when(is_system, F.struct("tokens", "role", "said"))).alias("system"),
    ).withColumn("starts", _window_starts(window_tokens, history_tokens)).select("conversation", F.struct(
        "system", "starts", F.flatten(F.transform("starts", lambda s, i: F.array_repeat(i, (
            F.coalesce(F.get("starts", i + 1)["number"], F.size("sizes") + 1) - s["number"]).cast("int")))).alias("windows")).alias("plan"))
    # a join on equal ids leaves out the conversation without one
    nameless = F.broadcast(plans.filter("conversation IS NULL").select(F.col("plan").alias("nameless")))
    planned = numbered.join(plans, "conversation", "left").join(nameless, F.col("conversation").isNull(), "left")
    of_plan = lambda name: F.coalesce(F.col(f"plan.{name}"), F.col(f"nameless.{name}"))
    placed = planned.withColumn("window", F.get(of_plan("windows"), F.col("number") - 1).cast("long"))
    linked = placed.select(
        "conversation", "number", "role", "said", "before", "window", of_plan("system").alias("system"),
        (F.get(of_plan("starts"), F.col("window").cast("int"))["number"] == F.col("number")).alias("leads"),
        F.get(of_plan("starts"), F.col("window").cast("int") + 1)["history"].alias("history"))
    is_history = F.col("history").isNotNull() & ~is_system & (F.col("before") >= F.col("history"))
    entry = lambda window, number, new, who, said: F.struct(
        window.alias("window"), number.alias("number"), F.lit(new).alias("new"), who.alias("role"), said.alias("said"))
    entries = F.array_compact(F.array(
        entry(F.col("window"), F.col("number"), True, F.col("role"), F.col("said")),
        F.when(is_history, entry(F.col("window") + 1, F.col("number"), False, F.col("role"), F.col("said"))),
        F.when(F.col("leads") & (F.col("number") > 1) & (F.col("window") > 0) & F.col("system").isNotNull(),
               entry(F.col("window"), F.lit(0), False, F.col("system.role"), F.col("system.said"))),
    ))
    parts = linked.select("conversation", F.explode(entries).alias("e")).select("conversation", "e.*").select(
        "conversation", "window", "number", "new", (F.col("new") & (F.col("role") == "assistant")).alias("learn"),
        F.concat(F.lit(_TURN), escape(F.col("role")), F.lit(_TEXT)).alias("head"), escape(F.col("said")).alias("body"))
    grouped = parts.groupBy("conversation", "window").agg(
        F.array_sort(F.collect_list(F.struct("number", "new", "learn", "head", "body"))).alias("parts"))
    spans = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start: int, end: int>>)").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(_END)).alias("at"),
            F.when(p["learn"], F.array_append(done["spans"], F.struct(
                (done["at"] + F.length(p["head"])).alias("start"),
                (done["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end")))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return grouped.select(
        F.col("conversation").alias(conversation), "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(_END))), "").alias("text"),
        spans.alias("loss"), F.size(F.filter("parts", lambda p: ~p["new"])).alias("repeated"))


def read_windows(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Conversations as the windows hold them: ``turns`` (role, text) in order and the texts ``learned`` from."""
    marked = F.split("text", r"<\|end\|>")
    pieces = F.slice(marked, F.col("repeated") + 1, F.size(marked) - 1 - F.col("repeated"))
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(_TURN) + 1, 2**31 - 1), _TEXT, 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, _TEXT) + len(_TEXT), 2**31 - 1)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    in_order = lambda c: F.flatten(F.array_sort(F.collect_list(F.struct("window", c)))[c])
    return windows.select(conversation, "window", F.length("text").alias("chars"), turns.alias("turns"), learned.alias("learned")).groupBy(
        conversation).agg(in_order("turns").alias("turns"), in_order("learned").alias("learned"), F.sum("chars").alias("formatted_chars"))


def chat_report(turns: DataFrame, **options) -> DataFrame:
    """Per conversation, read back from its windows: counts and digests of its turns and of the texts learned from."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_windows(chat_windows(turns, **options)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))
