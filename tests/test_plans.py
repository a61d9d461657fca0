"""Physical-plan checks: one shuffle for the rollup, pruned scans, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

from civicflow.plans import batch, serving
from civicflow.streaming import speed_layer

from table_helpers import data_dir


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_yearly_counts_shuffles_once_and_prunes_columns(spark):
    df = batch.yearly_counts_frame(spark, data_dir("sf0.01"))
    text = formatted(df)
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "Arguments: hashpartitioning(area" in text
    assert "ReadSchema: struct<creation_date:string,community_area:string>" in text
    assert "ReadSchema: struct<sr_type:string,created_date:string,legacy_record:string,community_area:string>" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_no_python_udfs_anywhere(spark):
    for df in (
        serving.area_report(spark, data_dir("sf0.01")),
        speed_layer.report_rejects(spark, data_dir("sf0.01")),
        batch.ingest_quality_report(spark, data_dir("sf0.01")),
    ):
        text = formatted(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_rollup_runs_whole_stage_codegen(spark):
    df = batch.yearly_counts_frame(spark, data_dir("sf0.01"))
    df.collect()
    assert "[codegen id :" in formatted(df)
