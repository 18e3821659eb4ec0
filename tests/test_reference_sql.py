"""Every job with reference SQL returns the same bag of rows as the SQL, on two data sets."""

import pytest

from crowdpulse.plans import jobs
from crowdpulse.plans.reference_sql import QUERIES
from crowdpulse.streaming import jobs as streaming_jobs
from tests.conftest import bag, data_dir, duck

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, name, dataset):
    base = data_dir(dataset)
    job = getattr(jobs, name, None) or getattr(streaming_jobs, name)
    got = job(spark, base).collect()
    want = duck(base, QUERIES[name])
    assert len(got) == len(want)
    assert bag(got) == bag(want)
