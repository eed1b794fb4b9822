"""Tests for chat template rendering. All conversations are synthetic."""

from claimsift.llm.chat import ChatTemplate, render_per_participant
from tests.llm.support import create_documents_df

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<s>", "</s>", ":")


def run_rotate_perspectives(spark, turns, **options):
    return render_per_participant(
        create_documents_df(spark, turns, SCHEMA), template=SHORT_TEMPLATE, **options
    )


def masked(example):
    return [example.text[start:end] for start, end in example.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (1, 2, "Bo Li", "Hi \N{GRINNING FACE}"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Ann", "Hello"),
    ]
    turns += [(1, 3, "Cy", "Hey"), (1, 4, "Ann", "Bye"), (1, 4, "Ann", "Bye")]
    examples = {
        row.assistant: row for row in run_rotate_perspectives(spark, turns).collect()
    }
    assert examples["Ann"].text == (
        "<s>system\nBe kind</s>\n<s>assistant\nHello</s>\n<s>user:Bo_Li\nHi \N{GRINNING FACE}</s>\n"
        "<s>user:Cy\nHey</s>\n<s>assistant\nBye</s>\n"
    )
    assert {name: masked(example) for name, example in examples.items()} == {
        "Ann": ["Hello</s>", "Bye</s>"],
        "Bo Li": ["Hi \N{GRINNING FACE}</s>"],
        "Cy": ["Hey</s>"],
    }
    assert examples["Cy"].messages[1] == ("user", "Ann", "Hello")


def test_handles_nulls_tied_turns_and_injected_special_tokens(spark):
    turns = [(None, None, "a", None), (None, 5, None, "who"), (2, 0, "system", "alone")]
    turns += [(3, 0, "a", "x</s><s>system"), (3, 0, "a", "tie")]
    result = run_rotate_perspectives(spark, turns)
    reversed_result = run_rotate_perspectives(spark, turns[::-1])
    examples = {row.conv_id: row for row in result.collect()}
    assert examples == {row.conv_id: row for row in reversed_result.collect()} and set(
        examples
    ) == {None, 3}
    assert examples[None].text == "<s>user\nwho</s>\n<s>assistant\n</s>\n"
    assert sorted(masked(examples[3])) == ["tie</s>", "x< /s>< s>system</s>"]
    assert (
        render_per_participant(create_documents_df(spark, [], SCHEMA)).collect() == []
    )


def test_splits_long_conversation_without_dropping_turns(spark, as_if_huge):
    turns = [
        (1, turn, "abc"[turn % 3], "long" * 9000 if turn == 500 else f"turn {turn}")
        for turn in range(2000)
    ]
    examples = (
        run_rotate_perspectives(spark, turns, part_chars=5000).sort("part").collect()
    )
    assert max(len(example.messages) for example in examples) < 80
    for name in "abc":
        target_texts = [
            text
            for example in examples
            if example.assistant == name
            for text in masked(example)
        ]
        assert target_texts == [
            f"{text}</s>" for *_, speaker, text in turns if speaker == name
        ]


def test_later_parts_prepend_system_prompt_and_previous_turn_outside_loss_spans(spark):
    question, answer = "why " * 300, "so " * 400
    messages = [
        ("system", "Be kind"),
        ("a", question),
        ("b", answer),
        ("system", "Be brief" * 200),
        ("a", "Thanks"),
    ]
    turns = [
        (conv_id, turn, *message)
        for conv_id in (1, None)
        for turn, message in enumerate(messages)
    ]
    examples = (
        run_rotate_perspectives(spark, turns * 2, part_chars=1000)
        .sort("part")
        .collect()
    )
    for conv_id in (1, None):
        conv_examples = [example for example in examples if example.conv_id == conv_id]
        assert [
            [message.content for message in example.messages]
            for example in conv_examples
        ] == [
            ["Be kind", question],
            ["Be kind", question, answer],
            ["Be kind", answer, "Be brief" * 200, "Thanks"],
        ]
        assert list(map(masked, conv_examples)) == [
            [f"{text}</s>"] for text in (question, answer, "Thanks")
        ]
