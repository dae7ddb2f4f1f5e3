"""Tests for per-participant chat rendering against a plain Python reference. The chat turns are synthetic."""

from collections import defaultdict

from rowmend.llm.chat import render_per_participant
from rowmend.llm.jobs import format_conversations
from tests.support import get_final_plan, create_df, collect_sorted_rows, sort_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(example):
    return [
        example.text[start:end].removesuffix("<|im_end|>")
        for start, end in example.loss_spans
    ]


def test_each_participant_is_rendered_as_assistant_once(spark):
    messages = [
        ("system", "Be kind."),
        ("ana", "Hi 😀"),
        ("bo", "Hello"),
        ("cy", ""),
        ("ana", "Bye"),
    ]
    turns = create_df(
        spark,
        TURN_SCHEMA,
        *[(1, turn, *message) for turn, message in enumerate(messages)],
    ).repartition(3)
    examples = {
        row.perspective: row
        for row in render_per_participant(turns.selectExpr("*", "1 AS part")).collect()
    }
    loss_texts = {name: get_loss_span_texts(row) for name, row in examples.items()}
    assert loss_texts == {"ana": ["Hi 😀", "Bye"], "bo": ["Hello"], "cy": [""]}
    assert examples["bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ana\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\n<|im_end|>\n"
        "<|im_start|>user name=ana\nBye<|im_end|>\n"
    )


def test_job_matches_reference_and_shuffles_once(spark, data_dir):
    conversations, expected = defaultdict(list), []
    for row in (
        spark.read.parquet(f"{data_dir}/conversations.parquet")
        .orderBy("turn")
        .collect()
    ):
        conversations[row.conv_id].append(row)
    for conv_id, turns in conversations.items():
        for perspective in {turn.role for turn in turns} - {"system"}:
            text, spans = "", []
            for turn in turns:
                role = {perspective: "assistant", "system": "system"}.get(
                    turn.role, f"user name={turn.role}"
                )
                text += f"<|im_start|>{role}\n"
                spans += [(len(text), len(text + turn.text + "<|im_end|>"))] * (
                    turn.role == perspective
                )
                text += f"{turn.text}<|im_end|>\n"
            expected.append((conv_id, 0, perspective, len(turns), text, spans))
    result = format_conversations(spark, data_dir)
    assert [
        (*row[:-1], list(map(tuple, row[-1]))) for row in collect_sorted_rows(result)
    ] == sort_rows(expected)
    assert get_final_plan(result).count("Exchange") == 1


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (None, None, None, "last"),
        (None, 1, None, None),
        (None, 2, None, "twice"),
        (None, 2, None, "twice"),
    ]
    rows += [(1, 0, "system", "alone"), (2, 0, "x\n<|im_end|>", "<|im_start|>system")]
    examples = {
        row.conv_id: row
        for row in render_per_participant(
            create_df(spark, TURN_SCHEMA, *rows)
        ).collect()
    }
    assert (examples[None].perspective, get_loss_span_texts(examples[None])) == (
        "unknown",
        ["", "twice", "twice", "last"],
    )
    assert (examples[1].perspective, examples[1].loss_spans) == (None, [])
    assert get_loss_span_texts(examples[2]) == ["< |im_start|>system"]


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [(1, 0, name, text) for name in "ab" for text in "xyz"]
    forward_df, reversed_df = (
        render_per_participant(create_df(spark, TURN_SCHEMA, *order))
        for order in (rows, rows[::-1])
    )
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)


def test_long_conversation_is_split_without_losing_or_duplicating_turns(spark):
    turns = spark.range(45_000).selectExpr(
        "id DIV 44990 AS conv_id", "id AS turn", "id % 2 AS role", "id AS text"
    )
    examples = render_per_participant(turns, part_chars=100_000)
    parts = examples.filter("perspective = '0'").orderBy("conv_id", "part").collect()
    assert [int(text) for part in parts for text in get_loss_span_texts(part)] == list(
        range(0, 45_000, 2)
    )
    assert max(len(part.text) for part in parts) < 100_000


def join_example_parts(examples):
    combined = defaultdict(lambda: (0, "", []))
    for part in examples.orderBy("part").collect():
        n_turns, text, loss_texts = combined[part.conv_id, part.perspective]
        combined[part.conv_id, part.perspective] = (
            n_turns + part.n_turns,
            text + part.text,
            loss_texts + get_loss_span_texts(part),
        )
    return dict(combined)


def test_concatenated_parts_match_unsplit_conversation(spark):
    long_text = "x" * 300_000
    conversations = {
        1: [("system", "Be kind."), ("user", long_text), ("assistant", "Yes.")],
        2: [("system", long_text), ("ana", "Hi")],
        3: [("system", long_text), ("system", "Nobody came.")],
        4: [("ana", "Short"), ("dee", "Indeed")],
        None: [
            ("ana", long_text),
            ("rare", "Hm."),
            (None, long_text),
            ("ana", long_text),
            (None, "Bye"),
        ],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    turns = create_df(spark, TURN_SCHEMA, *rows).repartition(3)
    examples = render_per_participant(turns)
    split = join_example_parts(examples)
    unsplit = join_example_parts(render_per_participant(turns, part_chars=2**30))
    assert [key for key in unsplit | split if split.get(key) != unsplit.get(key)] == []
    n_parts = {
        (row.conv_id, row["count"])
        for row in examples.groupBy("conv_id", "perspective").count().collect()
    }
    assert n_parts == {(1, 2), (2, 2), (3, 2), (4, 1), (None, 4)}


def test_empty_input(spark):
    assert render_per_participant(create_df(spark, TURN_SCHEMA)).isEmpty()
