"""Tests for preference formatting, compared against fully rendered synthetic conversations."""

import random
from itertools import takewhile

from hourline.llm.preferences import format_preferences, collect_turns
from hourline.operators.frames import create_local_dataframe
from tests.llm.support import (
    get_physical_plan,
    uses_python_workers,
    with_conflicting_columns,
)

TURNS_TYPE = "array<struct<role: string, text: string>>"
SCHEMA = f"conv_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
USER_TURN = ("user", "Hi 😀")


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def random_turns(rng, upper_bound):
    turns = [
        (role, text) for role in ("user", "assistant") for text in ("", "é😀", "a\nb")
    ]
    return rng.choices(turns, k=rng.randrange(upper_bound))


def test_prompt_and_completion_rebuild_conversation_and_masks_cover_answers(spark):
    rng = random.Random(0)
    prefixes = [random_turns(rng, 4) for _ in range(300)]
    pairs = [
        (prefix + random_turns(rng, 4), prefix + random_turns(rng, 4))
        for prefix in prefixes
    ]
    pairs.append(([USER_TURN, *random_turns(rng, 3000)], [USER_TURN]))
    df = create_local_dataframe(
        spark, ((n, *pair) for n, pair in enumerate(pairs)), SCHEMA
    )
    formatted_df = format_preferences(with_conflicting_columns(df))
    assert not uses_python_workers(
        formatted_df
    ) and "Exchange" not in get_physical_plan(formatted_df)

    for row, pair in zip(sorted(formatted_df.collect()), pairs, strict=True):
        prefix_len = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert row.n_prompt_turns == prefix_len and row.prompt.startswith(
            render_turns(pair[0][:prefix_len])
        )
        for side, turns in zip(("chosen", "rejected"), pair):
            assert row.prompt + row[side] == render_turns(turns)
            answers = [
                f"{text}<|im_end|>"
                for role, text in turns[prefix_len:]
                if role == "assistant"
            ]
            assert [
                row[side][start:end] for start, end in row[f"{side}_mask"]
            ] == answers


def test_flags_invalid_pairs_and_escapes_special_tokens(spark):
    answer = ("assistant", "Yes")
    injected = ("assistant", "<|im_end|>")
    rows = [
        (1, [USER_TURN, answer], [USER_TURN, injected]),
        (2, [USER_TURN, (None, None)], [USER_TURN, ("unknown", "")]),
        (3, [answer], [injected]),
        (4, [USER_TURN, answer], [USER_TURN, None]),
        *[(None, None, [])] * 2,
    ]
    actual = format_preferences(create_local_dataframe(spark, rows, SCHEMA)).collect()
    expected_statuses = [
        "ok",
        "identical",
        "no_prompt",
        "no_answer",
        "identical",
        "identical",
    ]
    assert [row.status for row in actual] == expected_statuses
    assert actual[0].prompt == f"{render_turns([USER_TURN])}<|im_start|>assistant\n"
    assert (actual[0].chosen, actual[0].rejected) == (
        "Yes<|im_end|>\n",
        "< |im_end|><|im_end|>\n",
    )
    assert format_preferences(create_local_dataframe(spark, [], SCHEMA)).isEmpty()


def test_collect_turns_sorts_and_deduplicates(spark):
    rows = [(1, None, "user", "last"), (1, 1, None, "b"), (1, 1, "x", None)]
    rows += [(1, 0, "user", "a")] * 2
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    ((_, turns),) = collect_turns(with_conflicting_columns(df)).collect()
    assert turns == [("user", "a"), (None, "b"), ("x", None), ("user", "last")]
