"""Each job against an independent DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from civicrank.plans import jobs
from civicrank.plans.statements import statements

from table_comparison import assert_same_rows, duck_for, rows_duck, rows_spark

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf_small, name):
    con = duck_for(sf_small)
    job = getattr(jobs, name)
    got = rows_spark(job(spark, sf_small))
    want = rows_duck(con, STATEMENTS[name])
    assert_same_rows(got, want)


# The gate stops the run on these rows; its report is compared below.
@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - {"input_quality_gate"}))
def test_job_matches_statement_on_odd_rows(spark, odd_dir, name):
    con = duck_for(odd_dir)
    got = rows_spark(getattr(jobs, name)(spark, odd_dir))
    want = rows_duck(con, STATEMENTS[name])
    assert_same_rows(got, want)


def test_gate_blocks_on_odd_rows_after_writing_report(spark, odd_dir, tmp_path):
    from civicrank.operators import quality
    from civicrank.sources.sinks import read_json_report
    from civicrank.sources.tables import Tables

    t = Tables(spark, odd_dir)
    with pytest.raises(quality.DataQualityError) as err:
        quality.run_input_quality(spark, t.ratings, t.catalogue, report_dir=str(tmp_path))
    assert "missing_identifiers" in str(err.value)
    doc = read_json_report(spark, str(tmp_path / "data_quality_input.json"))
    assert doc["passed"] is False and doc["rows_in"] == doc["rows_out"] + doc["rows_dropped"]
    res = quality.run_input_quality(spark, t.ratings, t.catalogue, raise_on_block=False)
    con = duck_for(odd_dir)
    assert_same_rows(rows_spark(res.report), rows_duck(con, STATEMENTS["input_quality_gate"]))
