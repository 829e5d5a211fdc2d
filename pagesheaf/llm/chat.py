"""Deduplicate and format chat logs that store a snapshot of the conversation after every turn.

These logs contain each conversation many times, as prefixes of its final snapshot. A rolling hash over the turns
fingerprints every prefix. An anti-join then keeps the conversations that are not a proper prefix of any other, and
only those are rendered. Everything is implemented with column expressions.

A conversation's messages are its distinct ``(turn, role, text)`` rows, ordered by ``turn`` with nulls last and ties
broken by digest. A null text is treated as empty and a null role as ``unknown``. Rows with a null ``conv_id`` are
dropped, and other columns are never read. Conversations are compared by their roles and texts, not by their turn
numbers. Empty input produces an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    length,
    lit,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pagesheaf.functions.expressions import let
from pagesheaf.llm.documents import text_or_empty
from pagesheaf.operators.ordering import OrderedGroups
from pagesheaf.operators.skew import join_small_lookup
from pagesheaf.scratch import checkpoint, staged

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_HASH_COLUMNS = ("hash_a", "hash_b")
_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a message as ``opening``, role, ``after_role``, text, ``closing``. Defaults to ChatML.

    Training spans cover the text and closing of messages from ``trained_roles``. Any ``marker`` within a role or
    text is replaced with ``escaped_marker`` so that content cannot inject message boundaries.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    marker: str = "<|"
    escaped_marker: str = "<\\|"

    def render(self, messages: Column) -> Column:
        """Render a message array as a struct of ``text`` and ``trained_spans`` (``start:end`` in code points)."""

        def escape(text: Column) -> Column:
            return replace(text, lit(self.marker), lit(self.escaped_marker))

        def render_message(message: Column) -> Column:
            header = concat(
                lit(self.opening), escape(message["role"]), lit(self.after_role)
            )
            body = concat(escape(message["text"]), lit(self.closing))
            is_trained = message["role"].isin(*self.trained_roles)
            return struct(
                header.alias("head"), body.alias("body"), is_trained.alias("trained")
            )

        def add_span(acc: Column, segment: Column) -> Column:
            start = acc["length"] + length(segment["head"])
            span = struct(
                start.alias("start"), (start + length(segment["body"])).alias("end")
            )
            spans = when(
                segment["trained"], concat(acc["spans"], array(span))
            ).otherwise(acc["spans"])
            return struct(span["end"].alias("length"), spans.alias("spans"))

        def concat_segments(segments: Column) -> Column:
            text = array_join(
                transform(
                    segments, lambda segment: concat(segment["head"], segment["body"])
                ),
                "",
            )
            initial = struct(lit(0), array()).cast(
                f"struct<length:int,spans:{_SPANS_SCHEMA}>"
            )
            return struct(
                text.alias("text"),
                aggregate(segments, initial, add_span)["spans"].alias("trained_spans"),
            )

        return let(transform(messages, render_message), concat_segments)


def deduplicate_conversations(
    turns: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``(conv_id, n_turns, n_copies)``, dropping proper prefixes and keeping the lowest id among duplicates."""
    with staged(
        _assign_message_positions(_prepare_messages(turns), part_turns)
    ) as positions:
        return _deduplicate_by_prefix(positions)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the rows of :func:`deduplicate_conversations` with their rendered ``text`` and ``trained_spans``.

    Long conversations are rendered with :func:`format_conversation_parts` and then concatenated. ``part_turns`` does
    not affect the result.
    """
    parts = format_conversation_parts(turns, template, part_turns)
    is_long = col("n_turns") > part_turns
    sorted_parts = sort_array(collect_list(struct("part", "text", "trained_spans")))
    merged = (
        parts.filter(is_long)
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(_concat_parts(sorted_parts).alias("chat"))
    )
    return (
        parts.filter(~is_long)
        .drop("part")
        .union(merged.select("conv_id", "n_turns", "n_copies", "chat.*"))
    )


def format_conversation_parts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Like :func:`format_conversations`, but with one row per ``part_turns`` messages and a 0-based ``part`` index.

    This way, no row or task has to hold a conversation of unbounded length. Texts are shuffled once.
    """
    messages = _prepare_messages(turns)
    message_key = struct("conv_id", "turn", "digest").alias("message")
    with staged(_assign_message_positions(messages, part_turns)) as positions:
        deduped = _deduplicate_by_prefix(positions)
        later_parts = positions.filter("part > 0").select(message_key, "part")
        messages = join_small_lookup(
            messages.select("*", message_key), later_parts, "message", "digest", "left"
        )
    message = struct(col("turn").isNull(), "turn", "digest", "role", "text")
    parts = (
        messages.fillna(0, "part")
        .groupBy("conv_id", "part")
        .agg(collect_set(message).alias("messages"))
    )
    deduped = deduped.withColumn(
        "part", explode(sequence(lit(0), _part_index(col("n_turns"), part_turns)))
    )
    rendered = parts.join(deduped, ["conv_id", "part"]).withColumn(
        "chat", template.render(sort_array("messages"))
    )
    return rendered.select(
        "conv_id", "part", "n_turns", "n_copies", "chat.text", "chat.trained_spans"
    )


def _concat_parts(parts: Column) -> Column:
    def append_part(acc: Column, part: Column) -> Column:
        def shift_spans(offset: Column) -> Column:
            fields = ("start", "end")
            return transform(
                part["trained_spans"],
                lambda span: struct(*((span[f] + offset).alias(f) for f in fields)),
            )

        spans = concat(acc["trained_spans"], let(length(acc["text"]), shift_spans))
        return struct(
            concat(acc["text"], part["text"]).alias("text"),
            spans.alias("trained_spans"),
        )

    initial = struct(lit(""), array()).cast(
        f"struct<text:string,trained_spans:{_SPANS_SCHEMA}>"
    )
    return aggregate(parts, initial, append_part)


def _prepare_messages(turns: DataFrame) -> DataFrame:
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = text_or_empty()
    digest = struct(*(xxhash64(lit(c), role, text).alias(c) for c in _HASH_COLUMNS))
    valid_turns = turns.select("conv_id", "turn", role, text, digest).filter(
        col("conv_id").isNotNull()
    )
    return valid_turns.toDF("conv_id", "turn", "role", "text", "digest")


def _part_index(position: Column, part_turns: int) -> Column:
    return floor((position - 1) / part_turns).cast("int")


def _assign_message_positions(messages: DataFrame, part_turns: int) -> DataFrame:
    """Return distinct message keys with their 1-based position in the conversation (``place``) and their ``part``."""
    message_keys = messages.select("conv_id", "turn", "digest").distinct()
    positions = (
        OrderedGroups(message_keys, "conv_id", [asc_nulls_last("turn"), "digest"])
        .with_row_number("place")
        .rows()
    )
    return positions.withColumn("part", _part_index(col("place"), part_turns))


def _compute_prefix_hashes(positions: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each prefix: the XOR of its message digests, each hashed with its ``place``.

    The running XOR is computed within each part and combined with the XOR of all earlier parts.
    """
    terms = positions.select(
        "conv_id",
        "part",
        "place",
        *(xxhash64("place", f"digest.{c}").alias(c) for c in _HASH_COLUMNS),
    )
    parts = terms.groupBy("conv_id", "part").agg(
        F.max("place").alias("end"), *(bit_xor(c).alias(c) for c in _HASH_COLUMNS)
    )
    conv_window = Window.partitionBy("conv_id")
    prior_hashes = (
        bit_xor(c).over(conv_window.orderBy("part")).bitwiseXOR(col(c)).alias(c)
        for c in _HASH_COLUMNS
    )
    parts = parts.select(
        "conv_id", "part", F.max("end").over(conv_window), struct(*prior_hashes)
    )
    rows = terms.join(
        parts.toDF("conv_id", "part", "n_turns", "carried"), ["conv_id", "part"]
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("place")
    prefix_hashes = (
        bit_xor(c).over(part_window).bitwiseXOR(col("carried")[c]).alias(c)
        for c in _HASH_COLUMNS
    )
    return rows.select("conv_id", "place", "n_turns", *prefix_hashes)


def _deduplicate_by_prefix(positions: DataFrame) -> DataFrame:
    # Reduce both sides to one row per hash before joining, since most conversations may share an opening turn.
    with staged(_compute_prefix_hashes(positions)) as prefixes:
        proper_prefixes = (
            prefixes.filter("place < n_turns").select(*_HASH_COLUMNS).distinct()
        )
        conversations = (
            prefixes.filter("place = n_turns")
            .groupBy(*_HASH_COLUMNS)
            .agg(F.min("conv_id"), F.min("n_turns"), count("*"))
        )
        deduped = conversations.join(
            proper_prefixes, list(_HASH_COLUMNS), "left_anti"
        ).drop(*_HASH_COLUMNS)
        return checkpoint(deduped.toDF("conv_id", "n_turns", "n_copies"))
