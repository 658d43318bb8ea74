"""Tests for the report jobs and the CLI."""

import pyarrow.parquet as pq
import pytest

from lexmill.cli import main
from lexmill.plans import companies_sql, keywords_sql, report_sql, sentiment_sql
from lexmill.plans.catalog import jobs
from lexmill.plans.report import library_report
from lexmill.sources.filesystem import Location
from lexmill.sources.tables import InputError
from tests.support import assert_same_table, failing_call, run_sql


def test_interrupted_report_resumes_on_rerun(
    spark, awkward_folder, small_folder, tmp_path
):
    with failing_call(Location, "rename", after=1), pytest.raises(OSError):
        library_report(spark, awkward_folder, output=str(tmp_path))
    committed_files = sorted((tmp_path / "word_counts").iterdir())
    assert not (tmp_path / "tf_idf").exists()

    for _ in range(2):
        assert (
            main(["run", "library_report", awkward_folder, "--output", str(tmp_path)])
            == 0
        )
    assert sorted((tmp_path / "word_counts").iterdir()) == committed_files
    for name, sql in {
        "tf_idf": keywords_sql.BOOK_TF_IDF,
        "sentiment_arc": sentiment_sql.SENTIMENT_ARC,
        "books": report_sql.LIBRARY_REPORT,
    }.items():
        assert_same_table(pq.read_table(tmp_path / name), run_sql(sql, awkward_folder))

    with pytest.raises(InputError, match="other inputs"):
        library_report(spark, small_folder, output=str(tmp_path))


def test_company_report_matches_individual_job_results(spark, awkward_folder, tmp_path):
    assert (
        main(["run", "company_news_report", awkward_folder, "--output", str(tmp_path)])
        == 0
    )
    for name, sql in {
        "distinctive_words": companies_sql.COMPANY_DISTINCTIVE_WORDS,
        "score_contributions": companies_sql.COMPANY_SCORE_CONTRIBUTIONS,
        "financial_words": companies_sql.FINANCIAL_TOP_WORDS,
        "profiles": companies_sql.COMPANY_POSITIVITY,
    }.items():
        assert_same_table(pq.read_table(tmp_path / name), run_sql(sql, awkward_folder))


def test_report_fails_before_writing_when_input_is_missing(spark, tmp_path, capsys):
    assert (
        main(["run", "library_report", str(tmp_path), "--output", f"{tmp_path}/report"])
        == 1
    )
    assert "book_lines is missing" in capsys.readouterr().err
    assert not (tmp_path / "report").exists()


def test_cli_passes_job_options_and_writes_result(spark, awkward_folder, tmp_path):
    options = [
        "--set",
        "negator=never",
        "--set",
        "k=2",
        "--result",
        f"{tmp_path}/result",
    ]
    assert main(["run", "negation_contributions", awkward_folder, *options]) == 0
    assert pq.read_table(tmp_path / "result")["place"].to_pylist() == [1, 2]


def test_cli_works_option_filters_books(spark, awkward_folder, tmp_path):
    options = ["--works", "[6]", "--result", f"{tmp_path}/result"]
    assert main(["run", "annotate_lines", awkward_folder, *options]) == 0
    assert pq.read_table(tmp_path / "result")["book_id"].to_pylist() == [6]


@pytest.mark.parametrize("job", ["zipf_fit"])
def test_cli_rejects_unknown_option(capsys, job):
    with pytest.raises(SystemExit):
        main(["run", job, "input", "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err


def test_cli_lists_all_jobs(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(jobs())
