"""Tests that all chat layouts normalize to the same turns and that formatting round-trips.

All conversations are synthetic test data.
"""

import json
import random

from pyspark.sql.functions import col, collect_list, sort_array, struct

from tests.llm.support import uses_python_udf, with_conflicting_columns
from tillhouse.llm.chat_layouts import LAYOUTS, Layout, FixedRoleRule, normalize_turns
from tillhouse.llm.chat_template import ChatTemplate, format_chats
from tillhouse.session import create_summary_df

TEMPLATE = ChatTemplate()
EXCHANGE = [("user", "Q"), ("assistant", "A")]
RECORDS = [
    (
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXCHANGE,
    ),
    ({"prompt": "Q", "completion": "A", "licence": {"name": "none"}}, EXCHANGE),
    ({"system": "S", "prompt": "Q", "response": "A"}, [("system", "S"), *EXCHANGE]),
    ({"instruction": "Q", "input": "", "output": "A"}, EXCHANGE),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        [("user", "Q\n\nC"), EXCHANGE[1]],
    ),
    ({"question": "Q", "answer": ""}, [EXCHANGE[0], ("assistant", "")]),
    ({"messages": [{"role": "user", "content": None}, None]}, [("user", ""), ("", "")]),
    (
        {"prompt": "ignored", "messages": [{"role": "user", "content": "Q"}]},
        EXCHANGE[:1],
    ),
    ({"prompt": "Q"}, [(None, None)]),
]


def make_turns_df(spark, rows):
    return create_summary_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def make_json_records_df(spark, json_strings):
    return create_summary_df(
        spark, enumerate(json_strings), "conv_id bigint, json string"
    )


def collect_conversations(turns_df):
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "turns"
    )
    rows = turns_df.groupBy("conv_id").agg(sorted_turns).orderBy("conv_id").collect()
    return [[(turn.role, turn.text) for turn in row.turns] for row in rows]


def parse_formatted_chats(parts_df):
    """Map each conversation ID to its parsed turns and the texts covered by its loss spans."""
    text = col("formatted")
    spans = col("loss_spans")
    conversations = {}
    parsed_df = parts_df.orderBy("part").select(
        "conv_id", TEMPLATE.read_turns(text), TEMPLATE.read_loss(text, spans)
    )
    for conv_id, turns, loss_texts in parsed_df.collect():
        acc = conversations.setdefault(conv_id, ([], []))
        acc[0].extend(map(tuple, turns))
        acc[1].extend(loss_texts)
    return conversations


def with_expected_loss_texts(turns):
    return turns, [text for role, text in turns if role == "assistant"]


def test_normalizes_json_records_with_mixed_layouts(spark, capsys):
    json_strings = [
        *(json.dumps(record) for record, _ in RECORDS),
        None,
        '{"prompt": "cut off',
    ]
    turns_df = normalize_turns(
        make_json_records_df(spark, json_strings), json_column="json"
    )
    assert collect_conversations(turns_df) == [
        *(expected for _, expected in RECORDS),
        *[[(None, None)]] * 2,
    ]
    assert (
        turns_df.filter("layout IS NULL").select("fingerprint").distinct().count() == 2
    )
    assert not uses_python_udf(format_chats(turns_df), capsys)


def test_detects_layout_per_row_in_merged_schema(spark, tmp_path):
    lines = (
        json.dumps(record | {"conv_id": conv_id})
        for conv_id, (record, _) in enumerate(RECORDS)
    )
    (tmp_path / "records.json").write_text("\n".join(lines))
    records_df = with_conflicting_columns(
        spark.read.json(str(tmp_path)), "layout", "record", "fingerprint"
    )
    assert collect_conversations(normalize_turns(records_df)) == [
        expected for _, expected in RECORDS
    ]


def test_supports_custom_nested_layout(spark):
    rules = (
        FixedRoleRule("user", ("ticket.body",)),
        FixedRoleRule("assistant", ("ticket.reply.text",)),
    )
    layouts = [
        *LAYOUTS,
        Layout("ticket", rules, required=("ticket.body", "ticket.reply.text")),
    ]
    records_df = make_json_records_df(
        spark, ['{"ticket": {"body": "Q", "reply": {"text": "A"}}}']
    )
    assert collect_conversations(
        normalize_turns(records_df, json_column="json", layouts=layouts)
    ) == [EXCHANGE]


def test_control_strings_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(6)
    fragments = [*TEMPLATE.control_strings, "\\", "<", "|end|>", "\n", "$1", "😀"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id in chats
        for turn, message in enumerate(chats[conv_id])
    ]
    parts_df = format_chats(normalize_turns(make_turns_df(spark, rows)))
    assert parse_formatted_chats(parts_df) == {
        conv_id: with_expected_loss_texts(turns) for conv_id, turns in chats.items()
    }
    for row in parts_df.collect():
        assert sum(map(row.formatted.count, TEMPLATE.control_strings)) == 3 * 5


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = "é" * 2_000_000
    rows = [(1, None, "user", "last"), (1, 2, "user", "b"), *[(1, 2, "user", "a")] * 2]
    rows += [
        (1, 0, None, "x"),
        (1, 1, "assistant", None),
        (None, 0, "assistant", long_text),
    ]
    turns_df = with_conflicting_columns(
        normalize_turns(make_turns_df(spark, rows)), "part", "start", "formatted"
    )
    user_turns = [("user", text) for text in ("a", "a", "b", "last")]
    assert parse_formatted_chats(format_chats(turns_df)) == {
        1: with_expected_loss_texts([("", "x"), ("assistant", ""), *user_turns]),
        None: with_expected_loss_texts([("assistant", long_text)]),
    }


def test_skewed_conversation_is_split_into_bounded_parts(spark):
    hot_key_turns = [("assistant", f"text {n // 700}") for n in range(2000)]
    rows = [
        *((1, n // 700, *turn) for n, turn in enumerate(hot_key_turns)),
        (2, 0, *EXCHANGE[0]),
    ]
    parts_df = format_chats(make_turns_df(spark, rows), turns_per_part=100)
    assert parse_formatted_chats(parts_df) == {
        1: with_expected_loss_texts(hot_key_turns),
        2: with_expected_loss_texts(EXCHANGE[:1]),
    }
    sizes_df = parts_df.filter("conv_id = 1").selectExpr("n_parts", "size(loss_spans)")
    assert sizes_df.collect() == [(20, 100)] * 20


def test_format_chats_handles_empty_input(spark):
    assert format_chats(normalize_turns(make_turns_df(spark, []))).collect() == []
