"""Tests for running individual corpus jobs from the command line."""

from muster.llm.__main__ import main
from muster.llm.warc import read_archive_index
from tests.llm.corpora import read_tuples, write_corpus


def test_job_writes_table_and_files_to_output_dir(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[(1, "a text"), (2, "A  text")],
        pages=[(7, "https://site.example/", "hi")],
    )
    for job in ("document_fingerprints", "archive_pages"):
        main([job, "--data", data_dir, "--out", f"{data_dir}/out"])
    first, second = read_tuples(
        f"{data_dir}/out", "document_fingerprints", "fingerprint"
    )
    assert first == second
    assert read_archive_index(spark, f"{data_dir}/out").select("page_id").collect() == [
        (7,)
    ]
