"""CLI tests, run on one synthetic table that has the columns of every input schema."""

import pytest

from tallyhouse.llm.__main__ import main
from tests.helpers import make_df, collect_sorted_rows

TEXT = "write soon to ann@mail.example"


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("input") / "table")
    rows = [(1, "chosen", TEXT, [1.0, 0.0]), (2, "rejected", TEXT, [0.8, 0.6])]
    make_df(
        spark, "id bigint, side string, text string, embedding array<float>", rows
    ).selectExpr(
        "*",
        *(f"id AS {name}" for name in ("doc_id", "page_id", "vec_id")),
        *(f"0 AS {name}" for name in ("pair_id", "turn", "label")),
        *(f"'en' AS {name}" for name in ("lang", "domain", "role", "url", "html")),
    ).write.parquet(
        path
    )
    return path


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("format-preferences {0}", "prompt_turns", [1]),
        ("redact {0}", "text", ["write soon to [EMAIL]"] * 2),
        ("drop-near-duplicates {0} --bits 3", "doc_id", [1]),
        ("identify-languages {0} {0}", "lang_pred", ["en"] * 2),
        ("mix {0} {0} en=1 --size 2", "doc_id", [1, 1, 2, 2]),
        ("remove-repeats {0} --length 20", "kept", [b"", TEXT.encode()]),
        ("group-vectors {0} --cosine 0.7", "component_id", [1, 1]),
        ("pack {0} --tokens 32", "sequence_id", [0]),
        ("search {0} {0} --top 1", "rank", [1, 1]),
    ],
)
def test_subcommand_runs_with_options(
    spark, table, tmp_path, command, column, expected
):
    main([*command.format(table).split(), "--output", f"{tmp_path}/result"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), column
    ) == list(zip(expected))


def test_writes_warc_and_reports_corrupt_records(table, tmp_path, capsys):
    main(["write-warc", table, f"{tmp_path}/archive"])
    (tmp_path / "archive" / "damaged.warc").write_text("made-up noise")
    main(["read-warc", f"{tmp_path}/archive", "--gaps"])
    assert capsys.readouterr().out.count("no version line") == 1
