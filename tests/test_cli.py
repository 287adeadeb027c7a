"""Test running jobs from the CLI with job-specific options."""

import pytest

from factloom.cli import discover_jobs, main


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_passes_options_to_job_and_writes_result(spark, small_warehouse, tmp_path):
    main(
        [
            "top_entities_per_attribute",
            small_warehouse,
            "--n",
            "2",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").groupBy().max("place").first()[0] == 2
    )


def test_failed_validation_exits_with_error_message(spark, tmp_path):
    null_name_df = spark.sql(
        "SELECT 1L entity_pos, 'x' entity_uuid, string(NULL) entity_name, '' entity_description"
    )
    null_name_df.write.parquet(f"{tmp_path}/raw_entities.parquet")
    with pytest.raises(SystemExit, match="entity_name_null"):
        main(["clean_entities", str(tmp_path), "--strict"])
