"""Test that jobs return the same rows after recovering from lost shuffle output."""

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.session import run_in_parallel
from tests.support import losing_shuffle_output, collect_rows

JOBS = [
    queries.personal_data_spans,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.document_languages,
    queries.near_duplicate_classes,
    queries.stored_tokens,
    queries.formatted_chats,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def outcomes(large_scale, test_data):
    def run_job(job):
        return sorted(
            map(repr, collect_rows(job(large_scale, str(test_data / "sf0.001"))))
        )

    baseline = run_in_parallel(large_scale, run_job, JOBS)
    with losing_shuffle_output(large_scale):
        recovered = run_in_parallel(large_scale, run_job, JOBS)
    return dict(zip(JOBS, zip(baseline, recovered)))


@pytest.mark.parametrize("job", JOBS)
def test_results_match_baseline_after_shuffle_output_loss(outcomes, job):
    baseline, recovered = outcomes[job]
    assert baseline
    assert recovered == baseline
