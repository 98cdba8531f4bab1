"""Format conversations as training texts with a loss mask, using only native Spark expressions.

A message consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Consecutive turns with the same role are merged into one message, separated by ``<|im_sep|>``.
To prevent special-token injection, a backslash is inserted after every ``<`` that precedes a pipe
or a backslash. The turns can therefore be parsed back losslessly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartveil.errors import ConfigurationError
from chartveil.llm.frames import broadcast_if_small
from chartveil.operators.joins import join_null_safe
from chartveil.sources.locations import ScratchSpace

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# Encodes a newline inside a role, since a literal newline terminates the message header.
BREAK_TOKEN = "<|im_break|>"


def escape(text: Column) -> Column:
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    return _replace(text, "<\\", "<")


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def format_chats(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation.

    Returns ``conv_id``, ``part``, ``is_cut``, the formatted ``text``, ``n_messages`` and
    ``loss_spans``: the 0-based ``start`` and ``length``, in code points, of each text from
    ``trained_roles``. A conversation of up to ``turns_per_part`` rows becomes a single part 0,
    regardless of turn numbering. Longer ones are flagged ``is_cut`` and split by turn number range,
    which spreads very long conversations across rows and tasks. Concatenating the parts in order
    reproduces the unsplit text: a message can cross a part boundary and is counted in the part
    where it starts. Span offsets are relative to their own part.

    A null role or text is treated as empty. Rows with a null turn sort last and get a null
    ``part`` in a split conversation. Rows with a null ``conv_id`` form one conversation. Rows with
    the same turn, including duplicates, are all kept and ordered by role and text. Other columns
    are ignored.
    """
    if turns_per_part < 1:
        raise ConfigurationError("A part must hold at least one turn.")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    ordered = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    part_turns = _with_parts(
        turns.select("conv_id", "turn", role, text), turns_per_part
    )
    return (
        part_turns.groupBy("conv_id", "part", "is_cut")
        .agg(
            F.transform(ordered, lambda turn: _escape_turn(turn, trained_roles)).alias(
                "turns"
            )
        )
        .transform(
            join_null_safe,
            _flag_split_messages(part_turns),
            ["conv_id", "part"],
            "left",
        )
        .fillna(False, ["starts_open", "ends_open"])
        .withColumn("runs", _group_consecutive_roles(F.col("turns")))
        .select(
            "conv_id",
            "part",
            "is_cut",
            F.array_join(F.transform("runs", _format_message), "").alias("text"),
            (F.size("runs") - F.col("starts_open").cast("int")).alias("n_messages"),
            _loss_spans(F.col("turns"), F.col("starts_open")).alias("loss_spans"),
        )
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``is_cut``. Long conversations are detected without reading ``text``."""
    turn = F.col("turn").cast("double")
    n_rows = F.count("*")
    # Narrow each part's turn range when several rows share a turn number.
    scaled_width = turns_per_part * (F.max(turn) - F.min(turn) + 1) / n_rows
    width = F.when(
        n_rows > turns_per_part, F.ceil(F.least(scaled_width, F.lit(turns_per_part)))
    )
    widths = (
        turns.groupBy("conv_id").agg(width.alias("width")).filter(F.isnotnull("width"))
    )
    is_cut = F.isnotnull("width")
    part = F.when(is_cut, F.floor(turn / F.col("width"))).otherwise(0)
    joined = join_null_safe(turns, _materialize_lookup(widths), ["conv_id"], "left")
    return joined.withColumns({"part": part, "is_cut": is_cut})


def _flag_split_messages(part_turns: DataFrame) -> DataFrame:
    """Flag whether each part of a split conversation starts or ends mid-message.

    The ``text`` column is not read, and the window runs over one row per part.
    """
    turn = F.struct("turn", "role")
    role_aggs = F.min(turn)["role"].alias("first_role"), F.max(turn)["role"].alias(
        "last_role"
    )
    parts = part_turns.filter("is_cut").groupBy("conv_id", "part").agg(*role_aggs)
    window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("part"))
    boundary_flags = parts.select(
        "conv_id",
        "part",
        (F.lag("last_role").over(window) == F.col("first_role")).alias("starts_open"),
        (F.lead("first_role").over(window) == F.col("last_role")).alias("ends_open"),
    )
    return _materialize_lookup(boundary_flags)


def _materialize_lookup(df: DataFrame) -> DataFrame:
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    return broadcast_if_small(ScratchSpace(df.sparkSession).keep(df), row_bytes)


def _escape_turn(turn: Column, trained_roles: Sequence[str]) -> Column:
    return F.struct(
        _replace(escape(turn["role"]), "\n", BREAK_TOKEN).alias("role"),
        escape(turn["text"]).alias("text"),
        turn["role"].isin(*trained_roles).alias("trained"),
    )


def _group_consecutive_roles(turns: Column) -> Column:
    """Group turns into runs of one ``role``, with 1-based ``first`` and ``last`` indices."""

    def make_run(role: Column, first: Column, last: Column) -> Column:
        return F.array(
            F.struct(role.alias("role"), first.alias("first"), last.alias("last"))
        )

    def merge(runs: Column, role: Column) -> Column:
        last_run = F.try_element_at(runs, F.lit(-1))
        i = F.coalesce(last_run["last"], F.lit(0)) + 1
        merged = F.concat(
            F.slice(runs, 1, F.size(runs) - 1), make_run(role, last_run["first"], i)
        )
        appended = F.concat(runs, make_run(role, i, i))
        return F.when(last_run["role"] == role, merged).otherwise(appended)

    empty_runs = F.array().cast("array<struct<role: string, first: int, last: int>>")
    return F.aggregate(turns["role"], empty_runs, merge)


def _format_message(run: Column) -> Column:
    texts = F.slice("turns", run["first"], run["last"] - run["first"] + 1)["text"]
    body = F.array_join(texts, SEPARATOR)
    header = F.concat(F.lit(START), run["role"], F.lit("\n"))
    prefix = F.when(F.col("starts_open") & (run["first"] == 1), SEPARATOR).otherwise(
        header
    )
    suffix = F.when(
        F.col("ends_open") & (run["last"] == F.size("turns")), ""
    ).otherwise(END)
    return F.concat(prefix, body, suffix)


def _loss_spans(turns: Column, starts_open: Column) -> Column:
    """Compute the loss spans, tracking the previous turn's role and end offset."""

    def make_state(role: Column, end: Column, spans: Column) -> Column:
        return F.struct(role.alias("role"), end.alias("end"), spans.alias("spans"))

    def merge(acc: Column, turn: Column) -> Column:
        header_length = len(END) + len(START) + F.length(turn["role"]) + 1
        gap = F.when(acc["role"] == turn["role"], len(SEPARATOR)).otherwise(
            header_length
        )
        start = acc["end"] + gap
        length = F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        spans = F.when(turn["trained"], F.concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return make_state(turn["role"], start + length, spans)

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    open_role = F.when(starts_open, turns[0]["role"])
    initial_state = make_state(
        open_role, F.when(starts_open, 0).otherwise(-len(END)), empty_spans
    )
    return F.aggregate(turns, initial_state, merge, lambda acc: acc["spans"])


def parse_turns(formatted: Column) -> Column:
    """Parse a full conversation's text into an array of (``role``, ``text``) structs."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = unescape(
            _replace(F.substr(header, F.lit(len(START) + 1)), BREAK_TOKEN, "\n")
        )
        texts = F.split(F.substr(message, F.length(header) + 2), re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, re.escape(END)), "")
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = F.transform(
        spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def digest_chats(formatted: DataFrame) -> DataFrame:
    """Parse formatted chats and compute counts and SHA-256 digests per conversation.

    Reconciling these with the source verifies that no turn was lost, altered or wrongly masked.
    A digest can't be computed part by part, so each conversation must fit in a single row.
    Only the parts of split conversations are shuffled for reassembly.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    loss = extract_loss_text(F.col("text"), F.col("loss_spans"))
    parts = formatted.select(
        "conv_id", "part", "is_cut", "n_messages", "text", loss.alias("loss")
    )
    merged = _merge_parts(parts.filter("is_cut"))
    chats = merged.unionByName(parts.filter("NOT is_cut").select(*merged.columns))
    return chats.withColumn("turns", parse_turns(F.col("text"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "n_messages",
    )


def _merge_parts(parts: DataFrame) -> DataFrame:
    ordered = F.sort_array(
        F.collect_list(F.struct(F.isnull("part"), "part", "text", "loss"))
    )
    n_messages = F.sum("n_messages").alias("n_messages")
    chats = parts.groupBy("conv_id").agg(n_messages, ordered.alias("parts"))
    texts = {name: F.array_join(f"parts.{name}", "") for name in ("text", "loss")}
    return chats.withColumns(texts).drop("parts")
