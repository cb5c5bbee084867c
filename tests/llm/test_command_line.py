import inspect

import pytest
from pyspark.errors import AnalysisException

from tallyworth.llm import jobs
from tallyworth.llm.__main__ import JOBS, main
from tallyworth.llm.fingerprints import diff_paragraphs
from tests.llm.corpora import write_documents


def test_cli_registers_all_jobs():
    functions = filter(inspect.isfunction, vars(jobs).values())
    assert set(JOBS) == {
        job
        for job in functions
        if inspect.getfullargspec(job).args == ["spark", "data_dir"]
    }


def test_saved_fingerprints_locate_edits_and_are_not_overwritten(spark, tmp_path):
    versions = []
    for name, text in {"old": "One.\n", "new": "One.\nAnd two.\n"}.items():
        data_dir = write_documents(spark, tmp_path / name, [None, text])
        argv = ["document_fingerprints", data_dir, f"{data_dir}/trees"]
        main(argv)
        versions.append(spark.read.parquet(argv[-1]))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv)
    assert [
        (edit.doc_id, edit.change, edit.chars)
        for edit in diff_paragraphs(*versions).collect()
    ] == [(1, "added", 9)]
