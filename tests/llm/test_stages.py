"""Tests for resuming a multi-stage pipeline, using synthetic documents."""

import pytest

from stakemap.llm.stages import run_resumably
from tests.llm.support import make_documents
from tests.support import column


def test_reruns_only_incomplete_and_stale_stages(spark, tmp_path):
    input_path = str(tmp_path / "documents.parquet")
    started_stages = []

    def make_drop_stage(text):
        def stage(spark, docs_df, data_dir):
            started_stages.append(text)
            return docs_df.where(docs_df.text != text)

        return f"without_{text}", stage

    def failing_stage(spark, docs_df, data_dir):
        return docs_df.where("assert_true(text = 'b', 'executor lost') IS NULL")

    def run(*stages):
        results = run_resumably(
            spark, stages, str(tmp_path), ["documents"], str(tmp_path / "kept")
        )
        return [sorted(column(df, "text")) for _, df in results]

    make_documents(spark, "abc").write.parquet(input_path)
    with pytest.raises(Exception, match="executor lost"):
        run(make_drop_stage("a"), ("without_b", failing_stage))
    assert run(make_drop_stage("a"), make_drop_stage("b")) == [["b", "c"], ["c"]]
    assert started_stages == ["a", "b"]

    assert run(make_drop_stage("c"), make_drop_stage("b")) == [["a", "b"], ["a"]]
    make_documents(spark, "d").write.parquet(input_path, mode="append")
    assert run(make_drop_stage("a"), make_drop_stage("b")) == [
        ["b", "c", "d"],
        ["c", "d"],
    ]
