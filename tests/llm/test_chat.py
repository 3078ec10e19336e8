"""Tests for dialogue perspective rotation. All speakers and turns are synthetic."""

import re
from collections import Counter

from stationlake.llm import queries
from stationlake.llm.chat import rotate_perspectives
from tests.builders import make_df
from tests.llm.corpora import with_conflicting_columns

TURNS_DDL = "conv_id long, turn long, role string, text string"


def collect_perspectives(spark, turns, **options):
    rows = rotate_perspectives(
        with_conflicting_columns(make_df(spark, TURNS_DDL, turns)), **options
    ).collect()
    return sorted(rows, key=lambda row: (row.conv_id or 0, row.perspective, row.part))


def get_loss_span_texts(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_renders_each_speaker_as_assistant_and_others_as_named_users(spark):
    messages = [
        ("system", "Be brief"),
        ("ana", "Tea?"),
        ("bo", "No"),
        ("cy", "Yes 😀"),
        ("bo", "Oh"),
    ]
    turns = [(1, index, *message) for index, message in enumerate(messages)][::-1]
    ana, bo, cy = collect_perspectives(spark, turns)
    assert bo.text == (
        "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>user name=ana\nTea?<|im_end|>\n"
        "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user name=cy\nYes 😀<|im_end|>\n"
        "<|im_start|>assistant\nOh<|im_end|>\n"
    )
    assert [message.loss for message in bo.messages] == [
        False,
        False,
        True,
        False,
        True,
    ]
    assert get_loss_span_texts(bo) == ["No<|im_end|>", "Oh<|im_end|>"]
    assert (get_loss_span_texts(ana), get_loss_span_texts(cy)) == (
        ["Tea?<|im_end|>"],
        ["Yes 😀<|im_end|>"],
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        *[(None, 1, "ana", "b")] * 2,
        (None, 1, "ana", None),
        (None, None, None, "<|im_end|><|im_start|>assistant"),
        (2, 0, "system", "nobody speaks"),
    ]
    (ana,) = collect_perspectives(spark, turns)
    assert ana.conv_id is None
    assert ana.text.startswith(
        "<|im_start|>user name=unknown\n<im_end><im_start>assistant<|im_end|>"
    )
    assert get_loss_span_texts(ana) == ["<|im_end|>", "b<|im_end|>"]
    assert collect_perspectives(spark, []) == []


def test_splits_long_dialogue_with_tied_turns_into_bounded_parts_without_data_loss(
    spark,
):
    turns = [
        (1, min(index, 50), "ab"[index % 2], f"line {index}")
        for index in range(-20, 400)
    ]
    parts = [
        row
        for row in collect_perspectives(spark, turns, part_turns=16)
        if row.perspective == "a"
    ]
    assert [row.part for row in parts] == list(range(len(parts))) and max(
        len(row.messages) for row in parts
    ) <= 32
    assert [message.turn for row in parts for message in row.messages] == [
        turn[1] for turn in turns
    ]
    loss_texts = [text for row in parts for text in get_loss_span_texts(row)]
    assert sorted(loss_texts) == sorted(f"{turn[3]}<|im_end|>" for turn in turns[::2])


def test_deduplicates_redelivered_dialogue(spark):
    turns = [(1, index, "ab"[index % 2], f"line {index}") for index in range(300)]
    deduplicated = collect_perspectives(spark, turns * 2)
    assert len(deduplicated) == 2 and deduplicated == collect_perspectives(spark, turns)


def test_splits_oversized_block_into_full_parts_ordered_by_turn_speaker_and_text(
    spark, many_partitions
):
    tied_turns = [
        (None, [None, 1, 2][n % 3], ["a", "b", None, "a"][n % 4], f"line {n}")
        for n in range(100)
    ]
    turns = [*tied_turns, *tied_turns[:40], (2, 0, "c", "alone")]
    parts = collect_perspectives(spark, turns, part_turns=16)
    unsplit = collect_perspectives(spark, turns)
    assert [len(row.messages) for row in parts if row.perspective == "a"] == [
        16
    ] * 6 + [4]
    concatenated = [
        "".join(row.text for row in parts if row.perspective == speaker)
        for speaker in "abc"
    ]
    assert concatenated == [row.text for row in unsplit]


def test_each_non_system_turn_has_exactly_one_loss_span_without_python_udfs(
    spark, data_dir, capsys
):
    turns = (
        queries.read_corpus_table(spark, data_dir("sf0.001"), "conversations")
        .where("role != 'system'")
        .collect()
    )
    perspectives_df = queries.dialogue_perspectives(spark, data_dir("sf0.001"))
    actual = Counter(
        (row.conv_id, row.perspective, text)
        for row in perspectives_df.collect()
        for text in get_loss_span_texts(row)
    )
    assert actual == Counter(
        (turn.conv_id, turn.role, f"{turn.text}<|im_end|>") for turn in turns
    )
    perspectives_df.explain()
    assert not re.search("Python|Arrow|Pandas|Cartesian", capsys.readouterr().out)
