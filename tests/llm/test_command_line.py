import pytest

from feedmart.llm.__main__ import JOBS, main
from tests.llm.corpus import documents
from tests.tables import rows


def test_job_accepts_directory_arguments_and_writes_output(spark, data, tmp_path):
    documents(spark, [(2, "two words"), (1, None)]).write.parquet(
        f"{data}/documents.parquet"
    )
    main(
        [
            "token_records",
            "--data",
            data,
            "--records",
            str(tmp_path / "records"),
            "--output",
            f"{data}/listed",
        ]
    )
    assert rows(
        spark.read.parquet(f"{data}/listed"), "doc_id", "start", "n_tokens"
    ) == [(1, 0, 1), (2, 1, 3)]
    assert list(tmp_path.glob("records/*.records"))
    main(["packed_sequences", "--data", data, "--output", f"{data}/packed"])
    assert rows(spark.read.parquet(f"{data}/packed"), "doc_ids", "offsets") == [
        ([2, 1], [0, 3])
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
