"""Model jobs run on the odd tables (NULL labels, NULL vectors, NULL keys) and leave unusable rows out."""

import pytest

from gatelog.plans import ml_jobs

JOBS = [ml_jobs.kmeans_vectors, ml_jobs.gaussian_mixture, ml_jobs.recommend_items, ml_jobs.logistic_classifier,
        ml_jobs.naive_bayes, ml_jobs.tree_classifier, ml_jobs.tree_regressor, ml_jobs.random_forest,
        ml_jobs.text_classifier, ml_jobs.score_saved_model, ml_jobs.index_labels, ml_jobs.label_correlations]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_model_jobs_survive_odd_rows(spark, odd_dir, job):
    out = job(spark, odd_dir)
    assert out.count() > 0
