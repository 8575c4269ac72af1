import random
from string import ascii_lowercase

import pytest

from tallyhouse.operators.similarity import (
    CHARACTERS_PER_EDIT,
    generate_candidate_pairs,
    fuzzy_join,
)
from tests.helpers import assert_rows, make_df, collect_sorted_rows


def find_similar_pairs(spark, left, right):
    dfs = make_df(spark, "a string, x string", left), make_df(
        spark, "b string, y string", right
    )
    return fuzzy_join(*dfs, {"a": "b", "x": "y"})


def test_edit_distance_threshold_scales_with_name_length(spark, either_size):
    typos = ["yestarday", "yesteday", "yessterday", "yestreday"]
    expected = [
        ("yesterday", "yesterday", 0),
        *((typo, "yesterday", 1) for typo in typos),
        ("halp", "help", 1),
        ("yestrdaymornng", "yesterdaymorning", 2),
        ("testerdaymorning", "yesterdaymorning", 2),
    ]
    left_names = [
        *(name for name, _, _ in expected),
        "halp",
        "yastarday",
        "light",
        None,
    ]
    right_names = ["yesterday", "help", "yesterdaymorning", "night", None]
    pairs = find_similar_pairs(
        spark,
        [(name, "x") for name in left_names],
        [(name, "x") for name in right_names],
    )
    assert_rows(pairs.select("a", "b", "slips"), expected)


def test_allows_typos_in_both_join_columns(spark):
    right = [("yesterday", "lanterns"), ("yesterday", "others")]
    pairs = find_similar_pairs(spark, [("yasterday", "lanternz")], right)
    assert_rows(pairs.select("y", "slips"), [("lanterns", 2)])


def test_blocking_retains_all_pairs_with_typos_in_one_column(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices("abcdé", k=rng.randint(2, 35))) for _ in range(600)]

    def add_typos(name):
        for _ in range(1 + len(name) // CHARACTERS_PER_EDIT):
            position = rng.randrange(1, len(name))
            inserted, num_deleted = rng.choice([("z", 0), ("z", 1), ("", 1)])
            name = name[:position] + inserted + name[position + num_deleted :]
        return name

    expected = {(add_typos(name), name) for name in names}
    pairs = find_similar_pairs(
        spark, [(a, "x") for a, _ in expected], [(b, "x") for b in names]
    )
    assert expected <= set(collect_sorted_rows(pairs, "a", "b"))


@pytest.mark.parametrize("shared", [None, "a", "x"])
def test_blocking_excludes_names_sharing_only_prefix_and_suffix(spark, shared):
    rng = random.Random(1)

    def make_name(column):
        return (
            "intro"
            if column == shared
            else f"the{''.join(rng.sample(ascii_lowercase, 8))}band"
        )

    rows = [(make_name("a"), make_name("x")) for _ in range(300)]
    dfs = make_df(spark, "a string, x string", rows), make_df(
        spark, "b string, y string", rows
    )
    candidates = generate_candidate_pairs(*dfs, {"a": "b", "x": "y"}).distinct()
    assert_rows(candidates, [row + row for row in rows])


def test_fuzzy_join_matches_brute_force_cross_join(spark, either_size):
    rng = random.Random(2)

    def add_typos(name):
        letters = list(name)
        for _ in range(rng.randint(0, 1 + len(name) // CHARACTERS_PER_EDIT)):
            i = rng.randrange(len(letters))
            j = rng.randrange(len(letters))
            if rng.random() < 0.2:
                letters[i], letters[j] = letters[j], letters[i]
            else:
                letters[i : i + rng.randint(0, 1)] = rng.choice(["z", ""])
        return "".join(letters)

    lengths = [1, 2, 5, 7, 10, 11, 12, 13, 22, 23, 24, 25, 35, 36, 50]
    names = ["".join(rng.choices("abcdé字", k=length)) for length in lengths]
    originals = [(a, x) for a in names for x in rng.sample(names, 3) * 6]
    left = [
        (add_typos(a), add_typos(x))
        for a, x in [*originals, *((a, "crowd") for a in names * 10)]
    ]
    right = [*((add_typos(a), add_typos(x)) for a, x in originals), *originals]
    right += [(add_typos(a), "crowd") for a in names * 15]

    def get_affix_deletion_keys(name):
        affixes = enumerate([name[:6], name[-6:]])
        return {
            (side, affix[:i] + affix[i + 1 :])
            for side, affix in affixes
            for i in range(7)
        }

    dfs = make_df(spark, "a string, x string", left), make_df(
        spark, "b string, y string", right
    )
    all_pairs = dfs[0].distinct().crossJoin(dfs[1].distinct())
    distances = all_pairs.selectExpr(
        "*", "levenshtein(a, b) AS ab", "levenshtein(x, y) AS xy"
    )
    expected = []
    for a, x, b, y, ab, xy in collect_sorted_rows(
        distances.where("greatest(ab, xy) < 7")
    ):
        mismatches = [
            (u, v, distance) for u, v, distance in ((a, b, ab), (x, y, xy)) if distance
        ]
        edit_costs = [
            distance - (distance == 2 and sorted(u) == sorted(v)) + (u[:1] != v[:1])
            for u, v, distance in mismatches
        ]
        max_edits = [1 + len(v) // CHARACTERS_PER_EDIT for _, v, _ in mismatches]
        if all(map(int.__le__, edit_costs, max_edits)) and all(
            u[:3] == v[:3]
            or u[-3:] == v[-3:]
            or (
                len(mismatches) == 1
                and get_affix_deletion_keys(u) & get_affix_deletion_keys(v)
            )
            for u, v, _ in mismatches
        ):
            expected.append((a, x, b, y, sum(edit_costs)))
    assert len(expected) > 1000
    assert_rows(find_similar_pairs(spark, left, right), expected)
