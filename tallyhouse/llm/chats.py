"""Convert chat logs to training text, dropping conversations that are prefixes of longer ones.

Many services log the full conversation history with every request, each time under a new id. To
detect these snapshots, each turn gets a rolling hash of all turns up to it. A conversation is a
prefix if its final hash matches a non-final hash of another conversation. Exact duplicates are
deduplicated by keeping the smallest id.

The input has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
ignored. Messages are ordered by ``turn`` (nulls last), then role (system, user, assistant, others),
then hash. Only the order is compared, not the turn numbers. Duplicate rows count once. A null role
becomes ``unknown``, null text becomes empty, and rows with a null id form one conversation.

All comparisons use hashes, and text is shuffled only once. Long conversations are hashed and
rendered in parts, so none is ever collected in a single task; only these need an additional sort.
"""

from __future__ import annotations

import operator
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    expr,
    format_string,
    inline,
    lead,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm.columns import let, prefix_scan, sanitize_text
from tallyhouse.operators.joins import Lookup, join_lookups, semi_join
from tallyhouse.operators.ordering import add_row_number_per_group
from tallyhouse.sources.scratch import materialize

MAX_TURNS_PER_PART = 256

_ROLE_ORDER = "system", "user", "assistant"
_MESSAGE_COLUMNS = "chat", "place", "digest"

# The two halves of a 128-bit hash.
_DIGEST_FIELDS = "low", "high"


class ChatTemplate(NamedTuple):
    """Message format: ``opening`` (with ``%s`` for the role), the message text, then ``closing``.

    Any ``markers`` in a role or text are escaped by inserting a space after their first character,
    so that content cannot inject message boundaries.
    """

    opening: str
    closing: str
    markers: tuple[str, ...] = ()


CHATML = ChatTemplate(
    "<|im_start|>%s\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)
PLAIN = ChatTemplate("%s: ", "\n\n")


def maximal_conversations(
    chat_log: DataFrame, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Drop prefix and duplicate conversations; return ``conv_id``, ``n_turns`` and ``n_copies``."""
    deduplicated = _drop_prefix_conversations(
        _assign_parts(_prepare_messages(chat_log), part_turns), part_turns
    )
    return deduplicated.select("chat.conv_id", "n_turns", "n_copies")


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = CHATML,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render deduplicated conversations, one row per ``part`` of up to ``part_turns`` messages.

    Parts are numbered from 0; concatenating their ``text`` in order gives the full conversation.
    ``assistant_spans`` marks the training targets: each assistant message and its closing
    delimiter, as ``start`` and exclusive ``end`` code point offsets within the part.
    """
    messages = _assign_parts(_prepare_messages(chat_log), part_turns)
    part_ids = sequence(lit(0).cast("bigint"), expr(f"(n_turns - 1) DIV {part_turns}"))
    retained_parts = _drop_prefix_conversations(messages, part_turns).withColumn(
        "part", explode(part_ids)
    )

    def with_sort_key(turn: Column) -> Column:
        return struct(turn.place, _digest(turn.role, turn.text), turn.alias("turn"))

    turns = sort_array(
        transform(collect_set(struct("place", "role", "text")), with_sort_key)
    )
    grouped = messages.groupBy("chat", "part").agg(turns["turn"].alias("turns"))
    return grouped.join(retained_parts, ["chat", "part"]).select(
        "chat.conv_id", "part", "n_turns", "n_copies", inline(array(_render(template)))
    )


def _prepare_messages(chat_log: DataFrame) -> DataFrame:
    """Normalize and hash messages, wrapping keys in structs for null-safe equality."""
    role = coalesce(col("role").cast("string"), lit("unknown"))
    role_rank = -array_position(lit(list(reversed(_ROLE_ORDER))), role)
    sort_key = struct(
        col("turn").isNull().alias("late"), "turn", role_rank.alias("speaker")
    )
    return chat_log.select(
        struct("conv_id").alias("chat"),
        sort_key.alias("place"),
        _digest(role, sanitize_text()).alias("digest"),
        role.alias("role"),
        sanitize_text().alias("text"),
    )


def _digest(*values: Column) -> Column:
    return struct(
        *(xxhash64(lit(field), *values).alias(field) for field in _DIGEST_FIELDS)
    )


def _xor_digests(one: Column, other: Column) -> Column:
    return struct(
        *(one[field].bitwiseXOR(other[field]).alias(field) for field in _DIGEST_FIELDS)
    )


def _assign_parts(messages: DataFrame, part_turns: int) -> DataFrame:
    """Add each message's ``part``. Row numbers are only computed for multi-part conversations."""
    message_counts = messages.groupBy("chat").count()
    long_chats = materialize(message_counts.where(col("count") > part_turns))
    if long_chats.isEmpty():
        return messages.withColumn("part", lit(0).cast("bigint"))
    long_chat_messages = semi_join(
        messages.select(*_MESSAGE_COLUMNS), long_chats, "chat"
    ).distinct()
    part_lookup = (
        add_row_number_per_group(
            long_chat_messages, "chat", ["place", "digest"], "position"
        )
        .where(col("position") > part_turns)
        .select(struct(*_MESSAGE_COLUMNS), expr(f"(position - 1) DIV {part_turns}"))
        .toDF("message", "part")
    )
    keyed = messages.withColumn("message", struct(*_MESSAGE_COLUMNS))
    return join_lookups(
        keyed, Lookup.unique(materialize(part_lookup), "message")
    ).fillna(0, ["part"])


def _prefix_hashes(messages: DataFrame, part_turns: int) -> DataFrame:
    """Compute each part's ``prefixes`` (one hash per message) and flag final parts as ``is_last``.

    A prefix hash is the XOR of the (position, message) hashes up to that message. Each part runs a
    local prefix scan, then XORs in the totals of the preceding parts.
    """
    digests = sort_array(collect_set(struct("place", "digest")))["digest"]
    positional_hashes = transform(
        digests, lambda digest, i: _digest(col("part") * part_turns + i, digest)
    )
    parts = materialize(
        messages.groupBy("chat", "part").agg(
            prefix_scan(positional_hashes, _xor_digests).alias("prefixes")
        )
    )
    is_single_part = (col("part") == 0) & (size("prefixes") < part_turns)
    multi_part = parts.where(~is_single_part)

    by_part = Window.partitionBy("chat").orderBy("part")
    preceding = by_part.rowsBetween(Window.unboundedPreceding, -1)
    preceding_totals = multi_part.select(
        "chat", "part", element_at("prefixes", -1).alias("total")
    ).select(
        *("chat", "part"),
        *(
            zeroifnull(bit_xor(f"total.{field}").over(preceding)).alias(field)
            for field in _DIGEST_FIELDS
        ),
        lead("part").over(by_part).isNull().alias("is_last"),
    )
    global_prefixes = transform(
        "prefixes", lambda prefix: _xor_digests(prefix, struct(*_DIGEST_FIELDS))
    )
    adjusted_parts = multi_part.join(preceding_totals, ["chat", "part"]).select(
        "chat", "part", global_prefixes, "is_last"
    )
    return (
        parts.where(is_single_part)
        .withColumn("is_last", lit(True))
        .union(adjusted_parts)
    )


def _drop_prefix_conversations(messages: DataFrame, part_turns: int) -> DataFrame:
    parts = _prefix_hashes(messages, part_turns)
    n_turns = col("part") * part_turns + size("prefixes")
    distinct_chats = (
        parts.where("is_last")
        .groupBy(element_at("prefixes", -1).alias("prefix"), n_turns.alias("n_turns"))
        .agg(F.min("chat").alias("chat"), count("*").alias("n_copies"))
    )
    non_final_hashes = F.slice(
        "prefixes", 1, size("prefixes") - col("is_last").cast("int")
    )
    proper_prefixes = parts.select(explode(non_final_hashes).alias("prefix")).distinct()
    return distinct_chats.join(proper_prefixes, "prefix", "anti").drop("prefix")


def _render(template: ChatTemplate) -> Column:
    """Render the ``turns`` column as a struct of ``text`` and ``assistant_spans``."""
    marker_pattern = "|".join(
        f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in template.markers
    )

    def escape_markers(text: Column) -> Column:
        return regexp_replace(text, marker_pattern, "$0 ") if marker_pattern else text

    def format_turn(turn: Column) -> Column:
        return struct(
            format_string(template.opening, escape_markers(turn.role)).alias("head"),
            concat(escape_markers(turn.text), lit(template.closing)).alias("body"),
            (turn.role == "assistant").alias("learned"),
        )

    def assemble_part(messages: Column) -> Column:
        def get_assistant_span(message: Column, end: Column) -> Column:
            start = end - length(message.body)
            return when(message.learned, struct(start.alias("start"), end.alias("end")))

        texts = transform(messages, lambda message: concat(message.head, message.body))
        ends = prefix_scan(transform(texts, lambda text: length(text)), operator.add)
        spans = array_compact(zip_with(messages, ends, get_assistant_span))
        return struct(
            array_join(texts, "").alias("text"), spans.alias("assistant_spans")
        )

    return let(transform("turns", format_turn), assemble_part)
