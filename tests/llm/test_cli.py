"""In-process tests for the corpus operator CLI, using synthetic texts."""

import pytest

from stakemap.llm.cli import main
from stakemap.llm.shards import Shards
from tests.llm.support import make_documents, make_df
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that resolves string options as paths under ``tmp_path``."""
    monkeypatch.setattr("stakemap.llm.cli.build_session", lambda: spark)
    make_documents(spark, ["a b c", "c b a"]).coalesce(1).write.parquet(
        str(tmp_path / "docs")
    )

    def run_command(name, **options):
        values = (
            tmp_path / value if isinstance(value, str) else value
            for value in options.values()
        )
        main([name, *(f"--{option}={value}" for option, value in zip(options, values))])

    return run_command


def test_commands_can_be_chained(spark, tmp_path, run):
    make_df(spark, "item_id int, text string", [(1, "x a b")]).write.parquet(
        str(tmp_path / "items")
    )
    run("decontaminate", documents="docs", benchmark="items", out="clean", window=2)
    run("encode", documents="clean", out="tokens")
    run("decode", tokens="tokens", out="texts")
    assert_same_rows(spark.read.parquet(str(tmp_path / "texts")), [(1, "c b a")])


def test_shards_can_be_resharded(spark, tmp_path, run):
    run("reshard", documents="docs", out="two", shards=2)
    run("reshard", documents="two", out="one", shards=1)
    sizes = [
        Shards.load(spark, str(tmp_path / name)).sizes() for name in ("two", "one")
    ]
    assert sizes == [{0: 6, 1: 6}, {0: 12}]


def test_recall_is_not_measured_without_duplicate_pairs(spark, tmp_path, run, capsys):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.0])]
    make_df(spark, "vec_id int, embedding array<double>", rows).write.parquet(
        str(tmp_path / "apart")
    )
    run("dedup-embeddings", embeddings="apart", out="groups")
    assert "Recall not measured" in capsys.readouterr().out
