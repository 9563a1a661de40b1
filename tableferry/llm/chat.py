"""Reconstruct dialogues from messages that quote each other, using only DataFrame functions.

Email and forum replies quote their parent message with a ``>`` prefix. Quoted passages are hashed
and joined to the message where they first appeared, which identifies each message's parent. The
quotes are then removed, and each reply chain becomes one dialogue.

Text is parsed once, before any shuffle. Linking uses ids and hashes, so quoted text is never
shuffled. No step collects a whole conversation into one task, regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    lower,
    md5,
    nvl,
    regexp_extract,
    regexp_replace,
    replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tableferry.llm.batches import text_of
from tableferry.operators.joins import skew_join, union_all
from tableferry.workspace import ScratchSpace, materialize, scratch_space

_QUOTE_MARKS = r"^[ \t]*+>[> \t]*+"
# A line such as "On Monday, Ann wrote:" that introduces a quote.
_ATTRIBUTION = r"(?md)^.*\b(?:wrote|writes):[ \t]*+\n(?=\n?[ \t]*+>)"
# Everything except letters, digits, line breaks and sentence-ending punctuation.
_DECORATION = r"[^\p{L}\p{N}\n.!?]++|[.!?](?!\s)"
# Turns are ordered within buckets of 2**_TURN_BUCKET_BITS turns, and then across buckets.
_TURN_BUCKET_BITS = 12
_UNKNOWN_TURN = 2**63 - 1


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each ``(conv_id, turn, role, text)`` row to its parent message and remove its quotes.

    The parent is the earlier message in the same conversation that is quoted at the lowest level.
    Ties go to the message with the most quoted text, then to the latest. Matching ignores case,
    punctuation and line wrapping, and one complete line or sentence is enough. A passage found in
    several messages is attributed to the earliest. If no quote matches, the parent is the previous
    turn. Lines in fenced code blocks are never treated as quotes.

    Returns ``conv_id``, ``turn``, ``role``, ``message_id``, ``content``, ``parent_id`` and
    ``quote_level``, which is null unless the link came from a quote.

    Identical rows are deduplicated. Distinct messages with the same turn are all kept, ordered by
    id. Null text is treated as empty, a null role stays null, and rows with a null ``conv_id`` form
    one conversation. A message with a null turn sorts last and is linked by quotes only. Other
    columns are ignored.
    """
    with scratch_space(messages.sparkSession) as scratch:
        parsed = scratch.keep(_parse_messages(messages))
        linked = _deduplicate_messages(parsed).join(
            _resolve_parents(parsed).drop("at"), "message_id"
        )
        output_cols = "conv_id", "turn", "role", _hex("message_id"), "content"
        return materialize(
            linked.select(*output_cols, _hex("parent_id"), "quote_level")
        )


def build_dialogues(messages: DataFrame, part_messages: int = 1000) -> DataFrame:
    """Group messages into dialogues in reply order. Takes the same input as ``link_replies``.

    The first reply to a message continues its dialogue. Every other reply starts a new dialogue
    whose ``replies_to`` references that message, so each message appears exactly once. A dialogue
    longer than ``part_messages`` is split across rows, numbered by ``part`` from 0.

    Returns ``conv_id``, ``dialogue_id`` (the id of its first message), ``part``, ``replies_to``,
    ``n_messages``, ``messages`` and ``text``, the messages in ChatML. In ``text``, a null role
    becomes ``unknown``, and ``<|`` inside a message is escaped so it can't form a special token.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be positive")
    message = struct(_hex("message_id"), "turn", "role", "content", "quote_level")
    part = floor(col("position") / part_messages).alias("part")
    entry = struct("position", _hex("parent_id"), message.alias("message"))
    with scratch_space(messages.sparkSession) as scratch:
        parsed = scratch.keep(_parse_messages(messages))
        links = scratch.keep(_resolve_parents(parsed))
        positions = _places(links, scratch)
        positioned = (
            _deduplicate_messages(parsed)
            .join(links, "message_id")
            .join(positions, "message_id")
        )
        parts = positioned.groupBy("conv_id", "dialogue_id", part)
        dialogues = materialize(
            parts.agg(sort_array(collect_list(entry)).alias("ordered"))
        )
    return dialogues.select(
        "conv_id",
        _hex("dialogue_id"),
        "part",
        col("ordered")[0]["parent_id"].alias("replies_to"),
        size("ordered").alias("n_messages"),
        col("ordered.message").alias("messages"),
        array_join(transform("ordered.message", _format_chatml), "\n").alias("text"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Derive a binary ``message_id``, unquoted ``content`` and hashed ``passages`` for each row."""
    input_cols = [
        col("conv_id"),
        col("turn").cast("long"),
        col("role").cast("string"),
        text_of(),
    ]
    derived_cols = {
        "message_id": unhex(md5(to_json(struct("conv_id", "turn", "role", "text")))),
        "conversation": to_json(struct("conv_id")),
        "lines": _parse_lines(col("text")),
    }
    content_cols = {
        "content": _unquoted_text(col("lines")),
        "passages": _hash_passages(col("lines"), col("conversation")),
    }
    return (
        messages.select(*input_cols)
        .withColumns(derived_cols)
        .withColumns(content_cols)
        .drop("text", "lines")
    )


def _deduplicate_messages(parsed: DataFrame) -> DataFrame:
    return parsed.drop("conversation", "passages").dropDuplicates(["message_id"])


def _hex(name: str) -> Column:
    return lower(F.hex(name)).alias(name)


def _parse_lines(text: Column) -> Column:
    """Split text into ``(level, body)`` lines, where ``level`` is the number of quote markers."""

    def parse_line(line: Column, in_code: Column) -> Column:
        prefix = when(in_code, "").otherwise(regexp_extract(line, _QUOTE_MARKS, 0))
        level = length(translate(prefix, " \t", ""))
        return struct(
            level.alias("level"), substr(line, length(prefix) + 1).alias("body")
        )

    def parse_section(section: Column, index: Column) -> Column:
        in_code = index % 2 == 1
        cleaned = when(in_code, section).otherwise(
            regexp_replace(section, _ATTRIBUTION, "")
        )
        return transform(split(cleaned, "\n"), lambda line: parse_line(line, in_code))

    # Each code fence starts a new section, so odd-indexed sections are code.
    unix_text = concat(lit("\n"), regexp_replace(text, r"\r\n?", "\n"))
    return flatten(transform(split(unix_text, r"\n(?=```)"), parse_section))


def _text_at_quote_level(lines: Column, level: Column) -> Column:
    """Return the text at one quote level, replacing lines at other levels with blank lines."""
    bodies = transform(lines, lambda line: when(line["level"] == level, line["body"]))
    return array_join(bodies, "\n", "")


def _unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines, dropping the blank line after each quote and any at either end."""

    def should_keep(line: Column, index: Column) -> Column:
        after_quote = coalesce(get(lines, index - 1)["level"] > 0, lit(False))
        return (line["level"] == 0) & ~(after_quote & (line["body"] == ""))

    return btrim(array_join(F.filter(lines, should_keep)["body"], "\n"), lit("\n"))


def _hash_passages(lines: Column, conversation: Column) -> Column:
    """Return the quote ``level``, hash and length (as ``weight``) of each line and sentence."""

    def normalise_level(level: Column) -> Column:
        text = regexp_replace(
            lower(_text_at_quote_level(lines, level)), _DECORATION, ""
        )
        for terminator, replacement in (("!", "."), ("?", "."), ("\n\n", ".\n")):
            text = replace(text, lit(terminator), lit(replacement))
        return struct(level.alias("level"), text.alias("bare"))

    def hash_level(normalised: Column) -> Column:
        def hash_passage(passage: Column) -> Column:
            digest = xxhash64(conversation, passage).alias("passage")
            return struct(
                normalised["level"].alias("level"),
                digest,
                length(passage).alias("weight"),
            )

        whole_lines = split(replace(normalised["bare"], lit(".")), "\n")
        sentences = split(replace(normalised["bare"], lit("\n")), r"\.")
        return transform(
            array_remove(array_union(whole_lines, sentences), ""), hash_passage
        )

    return flatten(
        transform(
            transform(array_distinct(lines["level"]), normalise_level), hash_level
        )
    )


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Return one row per ``message_id`` with its turn (``at``), ``parent_id`` and ``quote_level``."""
    message = struct(nvl("turn", lit(_UNKNOWN_TURN)).alias("at"), "message_id")
    messages = parsed.select(
        "conversation", "turn", message.alias("message"), "passages"
    )
    without_turn = messages.filter(isnull("turn")).select("message")
    candidates = _quoted_parents(messages)
    for fallback in (_preceding_turns(messages), without_turn):
        candidates = candidates.unionByName(fallback, allowMissingColumns=True)
    best = F.max(struct(-col("level"), "weight", "parent", "level")).alias("best")
    resolved = candidates.groupBy("message.message_id", "message.at").agg(best)
    return resolved.selectExpr(
        "message_id",
        "at",
        "best.parent.message_id AS parent_id",
        "best.level AS quote_level",
    )


def _quoted_parents(messages: DataFrame) -> DataFrame:
    """Sum the ``weight`` of quoted passages per message, quote level and earlier ``parent``.

    Duplicates of a message scale all its weights equally, so the ranking is unaffected.
    """
    conversation_hash = xxhash64("conversation").alias("scope")
    passages = messages.select("message", conversation_hash, inline("passages"))
    join_keys = ["scope", "passage"]
    originals = (
        passages.filter("level = 0")
        .groupBy(*join_keys)
        .agg(F.min("message").alias("parent"))
    )
    matched = skew_join(passages.filter("level > 0"), originals, join_keys).filter(
        "parent < message"
    )
    return matched.groupBy("message", "level", "parent").agg(
        F.sum("weight").alias("weight")
    )


def _preceding_turns(messages: DataFrame) -> DataFrame:
    """Set each message's ``parent`` to the first message of the nearest earlier turn."""
    with_turn = messages.filter(isnotnull("turn")).select(
        "conversation", "turn", "message"
    )
    bucket = shiftright("turn", _TURN_BUCKET_BITS).alias("stretch")
    bucket_window = Window.partitionBy("conversation", "stretch").orderBy("turn")
    turns = (
        with_turn.groupBy("conversation", bucket, "turn")
        .agg(F.min("message").alias("opener"))
        .withColumn("parent", lag("opener").over(bucket_window))
        .withColumn(
            "inner", isnotnull("parent") & isnotnull(lead("turn").over(bucket_window))
        )
    )
    # Only the first and last turn of each bucket share a window partition with other buckets.
    boundary_window = Window.partitionBy(
        "conversation", when(col("inner"), col("stretch"))
    )
    parent = coalesce(
        "parent", lag("opener").over(boundary_window.orderBy("turn"))
    ).alias("parent")
    join_keys = ["conversation", "turn"]
    return skew_join(with_turn, turns.select(*join_keys, parent), join_keys).select(
        "message", "parent"
    )


def _places(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute each message's ``dialogue_id`` and ``position`` by pointer jumping.

    Only first replies point to their parent, so no two unresolved pointers target the same message.
    Each iteration writes only the pointers it updates.
    """
    first_reply = F.min(struct("at", "message_id"))["message_id"]
    replies = links.filter(isnotnull("parent_id"))
    edges = replies.groupBy(col("parent_id").alias("above")).agg(
        first_reply.alias("message_id")
    )
    pointers = links.join(edges, "message_id", "left").select(
        "message_id",
        coalesce("above", "message_id").alias("above"),
        isnotnull("above").cast("long").alias("position"),
        isnull("above").alias("arrived"),
    )
    resolved = []
    while True:
        pointers, (n_unresolved,) = scratch.measure(pointers, count_if(~col("arrived")))
        resolved.append(pointers.filter("arrived"))
        if not n_unresolved:
            return union_all(resolved).selectExpr(
                "message_id", "above AS dialogue_id", "position"
            )
        unresolved = pointers.filter("NOT arrived")
        ancestors = union_all([*resolved, unresolved]).toDF(
            "above", "beyond", "further", "arrives"
        )
        pointers = unresolved.join(ancestors, "above").selectExpr(
            "message_id",
            "beyond AS above",
            "position + further AS position",
            "arrives AS arrived",
        )


def _format_chatml(message: Column) -> Column:
    body = concat(
        coalesce(message["role"], lit("unknown")), lit("\n"), message["content"]
    )
    escaped = replace(body, lit("<|"), lit("< |"))
    return concat(lit("<|im_start|>"), escaped, lit("<|im_end|>"))
