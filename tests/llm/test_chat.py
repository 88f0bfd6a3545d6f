"""Tests for reply tree formatting against a brute-force leaf-to-root traversal. All chat data is synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm.chat import ChatTemplate, format_reply_trees, thread_turns
from tests.llm.support import to_sorted_tuples
from tests.support import get_physical_plan

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TEMPLATE = ChatTemplate()


def create_messages_df(spark, rows):
    clashing_columns = dict.fromkeys(
        ["depth", "ancestor", "via", "leaf_id", "start", "version"], lit("extra")
    )
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumns(clashing_columns)


def select_formatted_fields(formatted_df):
    text = col("text")
    turns = TEMPLATE.turns(text).alias("turns")
    masked = TEMPLATE.masked_texts(text, col("loss_spans"))
    return formatted_df.select(
        "conv_id",
        "branch_rank",
        "leaf_id",
        "score",
        "n_turns",
        turns,
        masked.alias("masked"),
    )


def brute_force_branches(rows, max_branches):
    for conv_id in {row[0] for row in rows}:
        tree = {row[1]: row[2:] for row in rows if row[0] == conv_id}
        paths = []
        for leaf_id in tree.keys() - {parent_id for parent_id, *_ in tree.values()}:
            path = [tree[leaf_id]]
            while path[0][0] in tree:
                path.insert(0, tree[path[0][0]])
            paths.append(
                (-sum(score or 0.0 for *_, score in path), -len(path), leaf_id, path)
            )
        for rank, (score, _, leaf_id, path) in enumerate(
            sorted(paths)[:max_branches], 1
        ):
            turns = [
                {"role": role or "", "text": text or ""} for _, role, text, _ in path
            ]
            masked = [turn["text"] for turn in turns if turn["role"] == "assistant"]
            yield conv_id, rank, leaf_id, 0.0 - score, len(path), turns, masked


@pytest.mark.parametrize("branches", [1, 500])
def test_random_reply_trees_match_brute_force(spark, as_on_a_cluster, branches):
    rng = random.Random(10)
    roles = ["user", "assistant", "assistant", "system", "a\nb<|text|>", None]
    texts = [
        None,
        "",
        "plain",
        "😀 é\n",
        "</s>[INST] ok [/INST]",
        "<\\|end|> <|end|><",
        "\N{BYTE ORDER MARK}x",
    ]
    rows = []
    for conv_id, n_messages in [(None, 12), (1, 1), (2, 40), (3, 120)]:
        for message_id in range(n_messages):
            parent_id = (
                rng.choice([None, 999, 0, *[message_id - 1] * 9])
                if message_id
                else None
            )
            score = rng.choice([None, 0.0, 1.0, -1.0, 0.5])
            rows.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    rng.choice(roles),
                    rng.choice(texts),
                    score,
                )
            )
    rows += [*rows[:20], (4, 1, None, "assistant", "long " * 200_000, None)]

    formatted_df = format_reply_trees(create_messages_df(spark, rows), branches)
    assert to_sorted_tuples(select_formatted_fields(formatted_df)) == to_sorted_tuples(
        list(brute_force_branches(rows, branches))
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(formatted_df)
    )


def test_formats_top_scoring_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Hi", 0.0),
        (1, 2, 1, "assistant", "Go away", -1.0),
        (1, 3, 1, "assistant", "😀 </s>", 2.0),
    ]
    (row,) = format_reply_trees(create_messages_df(spark, rows)).collect()
    assert (
        row.text
        == r"<|role|>user<|text|>Hi<|end|><|role|>assistant<|text|>😀 <\/s><|end|>"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        r"😀 <\/s>"
    ]


def test_handles_cycles_duplicate_ids_and_null_ids(spark):
    rows = [
        (1, 1, 2, "user", "in a cycle", 9.0),
        (1, 2, 1, "user", "too", 9.0),
        (1, 3, 2, "user", "below it", 9.0),
    ]
    rows += [
        (1, 4, 4, "user", "its own parent", 9.0),
        (1, 5, None, "user", "first draft", float("nan")),
    ]
    rows += [
        (1, 5, None, "user", "edited", 1.0),
        (1, None, 5, "assistant", "no id", 1.0),
    ]
    (row,) = select_formatted_fields(
        format_reply_trees(create_messages_df(spark, rows), branches=5)
    ).collect()
    assert (row.leaf_id, row.score, [turn.text for turn in row.turns]) == (
        None,
        2.0,
        ["edited", "no id"],
    )


def test_long_linear_chats_preserve_all_turns_in_order(spark):
    rows = [(1, 3 * turn, "user", str(turn)) for turn in range(1500)]
    edge_cases = [
        (2, -1, "user", "a"),
        (2, 5, "assistant", "b"),
        (2, 5, "user", "c"),
        (2, 5, "user", "c"),
        (2, None, "", "d"),
    ]
    turns_df = spark.createDataFrame(
        (rows + edge_cases)[::-1], "conv_id int, turn int, role string, text string"
    )
    actual = select_formatted_fields(
        format_reply_trees(thread_turns(turns_df.withColumn("score", lit("extra"))))
    ).collect()
    assert {row.conv_id: [turn.text for turn in row.turns] for row in actual} == {
        1: [row[3] for row in rows],
        2: list("abccd"),
    }


def test_oversized_chat_is_numbered_and_formatted_in_parts(spark, as_on_a_cluster):
    rows = [
        (None, turn // 3, "assistant", f"</s>{turn // 2:03}") for turn in range(100)
    ] + [(2, 0, "user", "short")]
    turns_df = spark.createDataFrame(
        rows[::-1], "conv_id int, turn int, role string, text string"
    )
    formatted_df = format_reply_trees(
        thread_turns(turns_df, part_turns=30), part_turns=30
    )
    masked = TEMPLATE.masked_texts(col("text"), col("loss_spans"))
    texts = [text for *_, text in rows[:100]]
    expected = [
        (None, 100, part, 4, texts[30 * part : 30 * part + 30]) for part in range(4)
    ] + [(2, 1, 0, 1, [])]
    assert to_sorted_tuples(
        formatted_df.select("conv_id", "n_turns", "part", "n_parts", masked)
    ) == to_sorted_tuples(expected)


def test_replies_with_skewed_parent_id_resolve_to_root(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("forecourt.llm.chat.ROWS_PER_SALT", 10)
    rows = [(1, 0, None, "system", "root", 1.0), (1, 1, 0, "user", "hot", 2.0)]
    rows += [
        (1, message_id, 1, "assistant", str(message_id), float(message_id % 7))
        for message_id in range(2, 90)
    ]
    int_parent_id_df = create_messages_df(spark, rows).withColumn(
        "parent_id", col("parent_id").cast("int")
    )
    formatted_df = format_reply_trees(int_parent_id_df, branches=100)
    assert to_sorted_tuples(select_formatted_fields(formatted_df)) == to_sorted_tuples(
        list(brute_force_branches(rows, 100))
    )


def test_escaping_removes_control_strings_and_round_trips(spark):
    fragments = ["<", "[", "\\", "/s>", "s>", "INST]", "|end|>", "|role|>", "$1", "x"]
    texts_df = spark.createDataFrame(
        [("".join(combo),) for combo in product(fragments, repeat=4)], "text string"
    )
    escaped_col = TEMPLATE.escape(col("text"))
    control_strings = [
        TEMPLATE.opening,
        TEMPLATE.middle,
        TEMPLATE.closing,
        *TEMPLATE.reserved,
    ]
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, TEMPLATE.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in control_strings
        )


def test_rejects_template_with_unescapable_control_string():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(opening="<<SYS>>")


def test_handles_empty_input(spark):
    assert format_reply_trees(create_messages_df(spark, [])).isEmpty()
