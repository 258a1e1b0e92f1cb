"""Tests for chat layouts, the chat template and loss masking. All chat turns are synthetic."""

import json
import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, struct, to_variant_object, try_parse_json

from tallyhouse.llm import jobs
from tallyhouse.llm.chat_layouts import (
    TURNS_SCHEMA,
    Layout,
    Messages,
    Turn,
    normalize_turns,
    group_turns,
)
from tallyhouse.llm.chat_template import ChatTemplate
from tests.llm.corpus import LONG_TEXT, table, with_clashing_columns
from tests.rows import values

RECORD_SCHEMA = pa.schema({"id": pa.int64(), "json": pa.string()})
TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
QA_TURNS = [("user", "Q"), ("assistant", "A")]


def convert_records(spark, records, *layouts):
    json_strings = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    df = with_clashing_columns(table(spark, enumerate(json_strings), RECORD_SCHEMA))
    return (
        normalize_turns(df, try_parse_json("json"), ["id"], *layouts)
        .orderBy("id")
        .collect()
    )


def compute_digests(turns_df, turns_per_part):
    parts = group_turns(with_clashing_columns(turns_df), turns_per_part)
    return jobs.compute_chat_digests(
        parts.withColumn("record", to_variant_object(struct("turns")))
    )


def test_detects_layout_per_record(spark):
    content_parts = [{"type": "text", "text": "Q"}, {"type": "image"}]
    cases = [
        (
            {
                "messages": [
                    {"role": "user", "content": content_parts},
                    {"content": "A", "role": "assistant"},
                ]
            },
            "messages",
            QA_TURNS,
        ),
        (
            {"messages": [{"role": None, "content": None}], "id": 5},
            "messages",
            [("", "")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            QA_TURNS,
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", QA_TURNS),
        (
            {"instruction": "Q", "input": "x", "output": "A"},
            "instruction",
            [("user", "Q\n\nx"), QA_TURNS[1]],
        ),
        (
            {"system": "", "prompt": "Q", "completion": "A"},
            "completion",
            [("system", ""), *QA_TURNS],
        ),
        (
            {"response": "A", "prompt": "Q", "completion": None, "meta": {"prompt": 1}},
            "response",
            QA_TURNS,
        ),
        (
            {"question": '{"a": 1}', "answer": 42},
            "question",
            [("user", '{"a": 1}'), ("assistant", "42")],
        ),
        *(
            (invalid_record, None, None)
            for invalid_record in [
                None,
                "",
                "{broken",
                "[1]",
                {},
                {"messages": []},
                {"prompt": "Q"},
            ]
        ),
        ({"messages": [{"from": "human", "value": "Q"}]}, None, None),
    ]
    assert [row[2:] for row in convert_records(spark, [case[0] for case in cases])] == [
        case[1:] for case in cases
    ]


def test_fingerprints_ignore_key_order_values_and_metadata(spark):
    records = [
        {"prompt": "a", "response": "b"},
        {"id": 1, "response": "", "prompt": ""},
        {"prompt": "", "output": ""},
    ]
    original, reordered, different_keys = (
        row.fingerprint for row in convert_records(spark, records)
    )
    assert original == reordered != different_keys


def test_supports_custom_nested_layout(spark):
    layout = Layout(
        "log",
        (Turn("system", ("setup.rules",)), Messages("log.events", "by.name", "said")),
        optional=(),
    )
    events = [{"by": {"name": role}, "said": text} for role, text in QA_TURNS]
    record = {"setup": {"rules": "S"}, "log": {"events": events}}
    assert convert_records(spark, [record], [layout])[0].turns == [
        ("system", "S"),
        *QA_TURNS,
    ]


def test_random_text_round_trips_with_exact_loss_mask(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "\\\\",
        "/s>",
        "|im_end|>",
        "INST]",
        "$1",
        "\n",
        "😀",
        "a",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(i % 6)
        ]
        for i in range(300)
    ]
    chats_df = spark.createDataFrame(zip(chats), f"turns {TURNS_SCHEMA}")
    rendered_df = chats_df.withColumns(
        {"text": template.render("turns"), "spans": template.loss_spans("turns")}
    )
    parsed_df = rendered_df.select(
        "*", template.parse("text"), template.masked_text(col("text"), "spans")
    )
    for turns, formatted, spans, parsed, masked in parsed_df.collect():
        control_strings = re.findall(
            "|".join(map(re.escape, template.controls)), formatted
        )
        assert control_strings == [
            template.start,
            template.separator,
            template.end,
        ] * len(turns)
        assert parsed == turns
        assert masked == "".join(
            content for role, content in turns if role == "assistant"
        )
        for start, length in spans:
            assert formatted[:start].endswith(f"assistant{template.separator}")
            assert formatted[start + length :].startswith(template.end)


def test_escape_leaves_safe_text_unchanged(spark):
    code = r"if a<b: print('\n', x[0], '</p>')"
    assert spark.range(1).select(ChatTemplate().escape(lit(code))).first()[0] == code


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=("<<SYS>>",))


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_edge_case_turns_round_trip_in_order_without_python_udfs(
    spark, capsys, turns_per_part
):
    ordered_turns = [
        (-1, None, None),
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (3, "assistant", LONG_TEXT),
        (10, "assistant", "</s>😀"),
        (None, "assistant", "last"),
    ]
    turns_df = table(
        spark,
        [(1, *row) for row in reversed(ordered_turns)] + [(None, 0, "user", "")],
        TURN_SCHEMA,
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    assistant_text = f"b{LONG_TEXT}</s>😀last"
    digests = compute_digests(turns_df, turns_per_part)
    assert values(digests) == [
        (None, 1, sha256(b"user\n\n").hexdigest(), 0, sha256(b"").hexdigest(), 36),
        (
            1,
            7,
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
            len(transcript) + 211,
        ),
    ]
    jobs.format_chats(
        group_turns(turns_df).withColumn("record", to_variant_object(struct("turns")))
    ).explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_splits_and_incrementally_hashes_turns_with_null_or_duplicate_indices(spark):
    # Synthetic test turns.
    ordered_turns = [
        (turn, "assistant", f"{i // 2} é{turn}")
        for turn in (5, None)
        for i in range(10)
    ]
    turns_df = table(
        spark,
        [(None, *row) for row in reversed(ordered_turns)] + [(1, 0, "user", "")],
        TURN_SCHEMA,
    )
    parts = group_turns(turns_df, 3)
    assert max(values(parts, "size(turns)")) == 3
    records = parts.withColumn("record", to_variant_object(struct("turns")))
    incremental_digests = values(jobs.compute_chat_digests(records, row_chars=100))
    transcript = "".join(f"{role}\n{text}\n" for _, role, text in ordered_turns)
    assert incremental_digests[0][:3] == (
        None,
        20,
        sha256(transcript.encode()).hexdigest(),
    )
    assert incremental_digests == values(jobs.compute_chat_digests(records))


def test_empty_input(spark):
    assert compute_digests(table(spark, [], TURN_SCHEMA), 2).isEmpty()


def test_formats_mixed_layout_files_and_preserves_invalid_lines(spark, tmp_path):
    # The chats and the malformed line are synthetic.
    lines = [
        '{"prompt": "Hi", "completion": "Yes"}',
        " ",
        '{"question": "Hi", "answer": "Yes"}',
        '{"prompt": ',
        "{}",
    ]
    (tmp_path / "chats.jsonl").write_text("\n".join(lines))
    chats = jobs.format_chat_files(spark, str(tmp_path))
    assistant_text = ChatTemplate().masked_text(col("formatted"), "loss_spans")
    assert values(
        chats.select(
            "layout", assistant_text, "unread", col("file").endswith("chats.jsonl")
        )
    ) == [
        (None, None, '{"prompt": ', True),
        (None, None, "{}", True),
        ("completion", "Yes", None, True),
        ("question", "Yes", None, True),
    ]
