"""Test that jobs return the same rows when shuffle output is lost mid-run, as on executor loss."""

from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial

import pytest

import corpus_pipeline
from issueclock.llm import jobs
from tests.llm.corpora import sort_rows

SHUFFLING_JOBS = [
    jobs.source_mix,
    jobs.stratified_shards,
    jobs.compressed_tokens,
    jobs.jaccard_components,
    jobs.template_line_dedup,
    jobs.conversation_prefixes,
    jobs.nearest_embeddings,
    jobs.filter_interactions,
    corpus_pipeline.run,
]


def total_task_count(context):
    scala_context = context._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    return (
        scala_context.statusStore()
        .executorSummary(scala_context.env().executorId())
        .totalTasks()
    )


def collect(context, query, *, losses):
    """Run the query and return its sorted rows and task count.

    If ``losses`` is true, drop all shuffle output once during each Spark job.
    """
    spark_env = context._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    initial_task_count = total_task_count(context)
    seen_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: query().collect())
        while losses and wait([future], timeout=0.005).not_done:
            if (
                new_job_ids := set(context.statusTracker().getActiveJobsIds())
                - seen_job_ids
            ):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)
                seen_job_ids |= new_job_ids
        return (
            sort_rows(future.result()),
            total_task_count(context) - initial_task_count,
        )


@pytest.mark.parametrize("job", SHUFFLING_JOBS, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, job):
    run_job = partial(collect, spark.sparkContext, partial(job, spark, sample_dir))
    expected, baseline_task_count = run_job(losses=False)
    # Losing shuffle output after it has been read is harmless, so a run may not retry any tasks.
    for _ in range(10):
        rows, task_count = run_job(losses=True)
        assert rows == expected
        if task_count > baseline_task_count:
            return
    pytest.fail("no task had to run again")
