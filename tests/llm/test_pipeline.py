"""Test the pipeline end to end on a corpus designed to exercise every stage."""

from concurrent.futures import ThreadPoolExecutor, wait

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lanewise.llm import documents
from lanewise.storage import materialize
from tests.llm.corpus import (
    make_docs_df,
    make_document_table,
    make_edge_case_docs,
    random_text,
)
from tests.support import collect_rows

CLEAN_TEXTS = {n: random_text(n, 80) for n in range(200)}
BAD_TEXTS = {
    200: random_text(200, 80).upper(),
    201: f"{random_text(201, 30)}\n{CLEAN_TEXTS[5]}",
    202: CLEAN_TEXTS[6],
    203: f"{CLEAN_TEXTS[7]} again",
}
ROWS = [
    (n, text, "en", "web" if n % 5 else "books")
    for n, text in (CLEAN_TEXTS | BAD_TEXTS).items()
]


@pytest.fixture(scope="module")
def stage_results(spark):
    results = [make_docs_df(spark, ROWS)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], ""), name))
    return results[1:]


def run_with_shuffle_loss(spark, action, jobs_between_losses=25):
    """Run ``action`` while periodically dropping all shuffle output to simulate executor loss.

    Each job is affected at most once, so none exhausts its retries. Returns the result and the
    number of simulated losses.
    """
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    n_losses, next_loss_job_id = 0, 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.01).not_done:
            job_ids = spark.sparkContext.statusTracker().getActiveJobsIds()
            if job_ids and min(job_ids) >= next_loss_job_id:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                n_losses, next_loss_job_id = (
                    n_losses + 1,
                    max(job_ids) + jobs_between_losses,
                )
    return future.result(), n_losses


def test_each_stage_transforms_previous_stage_output(stage_results):
    outputs = [
        dict(docs.select("doc_id", "text").collect()) for docs in stage_results[:-1]
    ]
    assert set(outputs[0]) == {*CLEAN_TEXTS, 201, 202, 203}
    assert outputs[1] == CLEAN_TEXTS | {201: random_text(201, 30), 203: BAD_TEXTS[203]}
    assert outputs[2] == CLEAN_TEXTS | {201: random_text(201, 30)}
    assert (
        80 < len(outputs[3]) < 120
        and 0.27 < sum(n % 5 == 0 for n in outputs[3]) / len(outputs[3]) < 0.4
    )
    packed = stage_results[4].filter("start = 0")
    assert collect_rows(packed, "doc_id") == collect_rows(stage_results[3], "doc_id")


def test_output_is_unchanged_by_shuffle_joins_and_shuffle_loss(
    spark, stage_results, tmp_path, monkeypatch
):
    tags = pa.array([{"crawl": "first"}] * len(ROWS), pa.map_(pa.string(), pa.string()))
    pq.write_table(
        make_document_table(ROWS).append_column("tags", tags),
        tmp_path / "documents.parquet",
    )
    monkeypatch.setattr(documents, "MAX_BROADCAST_ROWS", -1)
    segments, n_losses = run_with_shuffle_loss(
        spark, lambda: corpus_pipeline.run(spark, str(tmp_path))
    )
    actual, expected = (
        collect_rows(result.filter("start = 0"), "doc_id", "doc_tokens")
        for result in (segments, stage_results[-1])
    )
    assert n_losses > 0 and actual == expected


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_all_stages_handle_edge_case_and_empty_input(spark, is_empty):
    docs = make_edge_case_docs(spark).filter(f"NOT {is_empty}")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_edge_case_docs(spark).dtypes
        docs = materialize(stage(spark, docs, ""), name)
    assert docs.isEmpty() == is_empty
