import pytest

from tallycast.llm.cli import main
from tests.llm.corpus import write_data_folder


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    output_path = str(tmp_path / "copies")
    args = [
        "exact-copies",
        "--data",
        write_data_folder(tmp_path, ["a b", "c", "a\tb"]),
        "--output",
        output_path,
    ]
    main(args)
    with pytest.raises(SystemExit, match="already exists"):
        main(args)
    assert dict(
        spark.read.parquet(output_path).select("doc_id", "keep_id").collect()
    ) == {0: 0, 1: 1, 2: 0}


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near-copy-groups" in capsys.readouterr().out
