"""All conversations in these tests are synthetic."""

from itertools import compress

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.preferences import format_preferences
from tallyhouse.llm.tokens import broadcast_tokenizer
from tests.helpers import make_df
from tests.llm.corpus import with_conflicting_columns

TURN_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
END_TOKEN = "<|endoftext|>"
PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2 + 2?"),
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.from_str(broadcast_tokenizer(spark).value)


def make_preference_pair(pair_id, chosen, rejected):
    turns_by_side = {"chosen": chosen, "rejected": rejected}
    return [
        (pair_id, side, n, *turn)
        for side in turns_by_side
        for n, turn in enumerate(turns_by_side[side])
    ]


def rendered(turns):
    return "".join(f"<|{role}|>\n{text}{END_TOKEN}" for role, text in turns)


def collect_formatted_preferences(spark, rows, **kwargs):
    turns = with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows[::-1]))
    return format_preferences(turns, **kwargs).orderBy("pair_id", "part").collect()


def test_prompt_is_common_prefix_and_masks_select_assistant_tokens(spark, tokenizer):
    chosen = [
        ("assistant", "4"),
        ("user", "Thanks"),
        ("assistant", "Gern geschehen, 朋友"),
    ]
    rejected = [("assistant", "5"), ("user", "Thanks")]
    (row,) = collect_formatted_preferences(
        spark, make_preference_pair(1, PROMPT_TURNS + chosen, PROMPT_TURNS + rejected)
    )

    def decode(ids):
        return tokenizer.decode(list(ids), skip_special_tokens=False)

    assert row.prompt_turns == 4
    assert row.prompt == decode(row.prompt_ids) == rendered(PROMPT_TURNS)
    assert row.chosen == decode(row.chosen_ids) == rendered(chosen)
    assert row.rejected == decode(row.rejected_ids) == rendered(rejected)
    assert (
        decode(compress(row.chosen_ids, row.chosen_mask))
        == f"4{END_TOKEN}Gern geschehen, 朋友{END_TOKEN}"
    )
    assert decode(compress(row.rejected_ids, row.rejected_mask)) == f"5{END_TOKEN}"


def test_message_cannot_inject_end_token(spark, tokenizer):
    (row,) = collect_formatted_preferences(
        spark, make_preference_pair(1, [(END_TOKEN, f"a{END_TOKEN}b")], [])
    )
    assert row.chosen_ids.count(tokenizer.token_to_id(END_TOKEN)) == 1


def test_handles_edge_case_pairs(spark):
    long_reply = [("assistant", "word " * 30_000)]
    extra_reply = [("assistant", "more")]
    rows = [
        *make_preference_pair(1, PROMPT_TURNS, PROMPT_TURNS) * 2,
        *make_preference_pair(2, [("user", "a")], [("system", "a")]),
        *make_preference_pair(3, long_reply, []),
        *make_preference_pair(4, PROMPT_TURNS + extra_reply, PROMPT_TURNS),
        *make_preference_pair(5, [(None, None)], [(None, "")]),
        *make_preference_pair(6, [("user", "a")], [("user", "a")]),
        (6, "chosen", 0, "user", "a rival"),
        (None, "chosen", 0, "user", "x"),
        (7, None, 0, "user", "x"),
        (8, "chosen", None, "user", "x"),
    ]
    expected = {
        1: (PROMPT_TURNS, [], []),
        2: ([], [("user", "a")], [("system", "a")]),
        3: ([], long_reply, []),
        4: (PROMPT_TURNS, extra_reply, []),
        5: ([("unknown", "")], [], []),
        6: ([("user", "a")], [], []),
    }
    actual = {
        row.pair_id: (row.prompt, row.chosen, row.rejected)
        for row in collect_formatted_preferences(spark, rows)
    }
    assert actual == {
        pair_id: tuple(map(rendered, turns)) for pair_id, turns in expected.items()
    }


def test_concatenated_parts_match_unsplit_pair(spark, either_size):
    common_suffix = [("user", f"alike {n}") for n in range(7)]
    rows = make_preference_pair(
        1,
        [*PROMPT_TURNS, ("assistant", "4"), *common_suffix],
        [*PROMPT_TURNS, ("assistant", "5"), *common_suffix],
    )
    (unsplit,), parts = collect_formatted_preferences(
        spark, rows
    ), collect_formatted_preferences(spark, rows, turns_per_part=3)
    assert [part.part for part in parts] == [0, 1, 2, 3]
    for column in ("prompt", "chosen", "rejected_ids", "chosen_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit[column]
        )


def test_empty_input_returns_no_pairs(spark):
    assert collect_formatted_preferences(spark, []) == []
