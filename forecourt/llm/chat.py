"""Format reply trees as training conversations using only DataFrame functions.

Each message has a ``conv_id`` identifying its tree, a ``message_id``, the ``parent_id`` of the message it replies to, a
``role``, a ``text`` and a ``score``. Paths are resolved by pointer jumping with self-joins, so trees of depth d take
log2(d) iterations. The iterations carry no text; it is joined only once, to the selected paths. To limit skew, replies
to hot messages are salted, each tree's leaves are pruned before the shuffle, and very long paths are split into parts.
"""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    encode,
    expr,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nanvl,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from forecourt.operators.joins import ROWS_PER_SALT, Lookup, join_on, join_salted
from forecourt.operators.sequences import add_row_number
from forecourt.workspace import materialize, materialize_with_metric

# Maximum number of turns per output row, and per window partition when numbering turns.
PART_TURNS = 4096

_MESSAGE_KEY = ("conv_id", "message_id")
_PATH_COLUMNS = ("conv_id", "branch_rank", "leaf_id", "score", "n_turns")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``opening``, role, ``middle``, text and ``closing``.

    If a role or text contains one of these delimiters or a ``reserved`` string, a backslash is inserted after that
    string's first character. If backslashes are already there, one more is added, so escaping is reversible. Text that
    does not resemble a control string is unchanged.
    """

    opening: str = "<|role|>"
    middle: str = "<|text|>"
    closing: str = "<|end|>"
    # Special tokens of widely used tokenizers and chat formats.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "Control strings need first characters that occur nowhere else in them, and no backslash."
            )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        prefix, suffix = self._patterns
        return regexp_replace(text, f"{prefix}(?={suffix})", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        prefix, suffix = self._patterns
        return regexp_replace(text, rf"({prefix})\\(?={suffix})", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with each turn's ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.middle, 1), self.opening, -1
            )
            text = substring_index(turn, self.middle, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text covered by each span of a loss mask.

        Spans are sliced from a UTF-32 copy, whose fixed width allows indexing without a scan. Each slice includes the
        preceding character, because the decoder would otherwise drop a leading byte order mark.
        """

        def extract_span(utf32: Column, span: Column) -> Column:
            span_bytes = substring(
                utf32,
                (4 * span["start"] - 3).cast("int"),
                (4 * span["length"] + 4).cast("int"),
            )
            return self.unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

        encoded_once = array(encode(formatted, "UTF-32"))
        return transform(
            encoded_once,
            lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
        )[0]

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.middle, self.closing, *self.reserved

    @property
    def _patterns(self) -> tuple[str, str]:
        """Regex patterns for a control string's first character, and for its remainder with any leading backslashes."""
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self._controls})
        )
        suffixes = "|".join(re.escape(control[1:]) for control in self._controls)
        return f"[{first_chars}]", rf"\\*+(?:{suffixes})"


def thread_turns(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Convert linear chats (``conv_id``, ``turn``, ``role``, ``text``) to messages whose parent is the previous turn.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role, then text.
    Numbering is distributed across tasks for chats with more than ``part_turns`` turns.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    order = [asc_nulls_last("turn"), "role", "text"]
    row_number = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*order))
        .cast("bigint")
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_chats = Lookup(
        turn_counts.filter(col("count") > part_turns).select("conv_id"), n=count("*")
    )
    if long_chats.measured["n"]:
        short_chat_turns, long_chat_turns = (
            long_chats.join(turns, ["conv_id"], how) for how in ("anti", "semi")
        )
        with_tiebreaker = long_chat_turns.withColumn(
            "copy", monotonically_increasing_id()
        )
        numbered = add_row_number(
            with_tiebreaker, ["conv_id"], [*order, "copy"], "message_id"
        ).drop("copy")
        numbered = numbered.unionByName(
            short_chat_turns.withColumn("message_id", row_number)
        )
    else:
        numbered = turns.withColumn("message_id", row_number)
    return numbered.drop("turn").selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree as one conversation per path.

    A path's score is the sum of its message scores; ties are broken by longer path, then smaller leaf ID.
    Returns ``conv_id``, the 1-based ``branch_rank``, ``leaf_id``, ``score``, ``n_turns``, the formatted ``text``, and
    the loss mask as ``loss_spans``: the 0-based ``start`` and ``length``, in code points, of each trained role's text.
    Each path produces one row, unless it has more than ``part_turns`` turns. It is then split at turn boundaries into
    ``n_parts`` rows, each with its own spans. Concatenating their texts in ``part`` order gives the full conversation.

    A null role or text is treated as empty, a null or NaN score as 0, and text is never truncated. A null ``conv_id``
    or ``message_id`` is treated as a regular ID. A message with a null or missing parent is a root; messages in or
    descended from a cycle have no root and are excluded. Rows with the same IDs are deduplicated, keeping the greatest
    by score, role, text and parent. Other columns are ignored, and empty input produces an empty result.
    """
    if part_turns < 1:
        raise ValueError("A part needs room for at least one turn.")
    messages = materialize(_deduplicate_messages(messages))
    resolved, jumps = _compute_ancestor_jumps(messages)
    parents = (
        messages.filter("parent_id IS NOT NULL")
        .selectExpr("conv_id", "parent_id AS message_id")
        .distinct()
    )
    leaves = join_on(resolved, parents, _MESSAGE_KEY, "anti")
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("depth"), asc_nulls_last("message_id")
    )
    top_leaves = leaves.withColumn(
        "branch_rank", F.row_number().over(rank_window)
    ).filter(col("branch_rank") <= branches)
    turns = join_on(
        _expand_paths(top_leaves, jumps),
        messages.select(*_MESSAGE_KEY, "role", "text"),
        _MESSAGE_KEY,
    )
    return _format_conversations(turns, template, part_turns)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    role, text = (
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    )
    # IDs are hashed to detect hot keys, so coerce message_id and parent_id to the same type.
    message_id, parent_id = (
        array("message_id", "parent_id")[index] for index in (0, 1)
    )
    version = struct(score, role, text, parent_id.alias("parent_id")).alias("version")
    versions = messages.select("conv_id", message_id.alias("message_id"), version)
    return (
        versions.groupBy(*_MESSAGE_KEY)
        .agg(F.max("version").alias("version"))
        .select(*_MESSAGE_KEY, "version.*")
    )


def _compute_ancestor_jumps(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's path ``score`` and ``depth``, and for each k a jump table of the 2^k-th ``ancestor``.

    A message is resolved once it reaches its root and is not advanced further. Every iteration resolves at least one
    message unless only cycles remain. Salted joins are used only if some tree is large enough to have a hot ancestor.
    """
    large_trees = (
        messages.groupBy("conv_id").count().filter(col("count") > ROWS_PER_SALT)
    )
    join = (
        join_on
        if large_trees.isEmpty()
        else partial(join_salted, rows_per_salt=ROWS_PER_SALT)
    )
    paths = messages.selectExpr(
        *_MESSAGE_KEY, "parent_id AS ancestor", "score", "1L AS depth"
    )
    resolved = paths.limit(0)
    jumps = []
    prev_n_unresolved = None
    while True:
        paths, n_unresolved = materialize_with_metric(paths, count("ancestor"))
        resolved = resolved.union(paths.filter("ancestor IS NULL"))
        unresolved = paths.filter("ancestor IS NOT NULL")
        if n_unresolved in (0, prev_n_unresolved):
            return resolved, jumps
        jumps.append(unresolved.select(*_MESSAGE_KEY, "ancestor"))
        ancestor_paths = resolved.union(unresolved).selectExpr(
            "conv_id",
            "message_id AS ancestor",
            "struct(ancestor, score, depth) AS above",
        )
        paths = join(
            unresolved, ancestor_paths, ["conv_id", "ancestor"], "left"
        ).selectExpr(
            *_MESSAGE_KEY,
            "above.ancestor AS ancestor",
            "score + coalesce(above.score, 0) AS score",
            "depth + coalesce(above.depth, 0) AS depth",
        )
        prev_n_unresolved = n_unresolved


def _expand_paths(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message on its path, with ``depth``. Each jump halves the remaining gaps."""
    nodes = leaves.selectExpr("*", "message_id AS leaf_id", "depth AS n_turns").select(
        *_PATH_COLUMNS, "message_id", "depth"
    )
    for k, jump in reversed(list(enumerate(jumps))):
        node_and_ancestor = f"array(struct(message_id, depth), struct(ancestor AS message_id, depth - {1 << k}L AS depth))"
        nodes = (
            join_on(nodes, jump, _MESSAGE_KEY, "left")
            .selectExpr(*_PATH_COLUMNS, f"inline({node_and_ancestor})")
            .filter("depth > 0")
        )
    return nodes


def _format_conversations(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.middle)
    ).alias("head")
    part = expr(f"(depth - 1) DIV {part_turns}").alias("part")
    escaped = turns.select(
        *_PATH_COLUMNS,
        part,
        "depth",
        "role",
        header,
        template.escape(col("text")).alias("body"),
    )
    part_window = Window.partitionBy("conv_id", "branch_rank", "part").orderBy("depth")
    running_window = part_window.rowsBetween(Window.unboundedPreceding, 0)
    tail_length = length("body") + len(template.closing)
    with_offsets = escaped.withColumn(
        "start", F.sum(length("head") + tail_length).over(running_window) - tail_length
    )

    turn = struct("depth", concat("head", "body", lit(template.closing)).alias("text"))
    span = struct("start", length("body").cast("bigint").alias("length"))
    return with_offsets.groupBy(*_PATH_COLUMNS, "part").agg(
        ceil(col("n_turns") / part_turns).alias("n_parts"),
        array_join(sort_array(collect_list(turn))["text"], "").alias("text"),
        sort_array(
            collect_list(when(col("role").isin(*template.trained_roles), span))
        ).alias("loss_spans"),
    )
