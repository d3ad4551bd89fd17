from __future__ import annotations

from tests.forum import write_inputs
from threadmill.operators.models import TrainingSet
from threadmill.plans import engagement


def test_coefficients_are_fitted_on_cached_feature_vectors(spark, store, monkeypatch):
    cache_states, original_fit = [], TrainingSet.fit

    def spy_fit(training_set, estimator):
        cache_states.append(training_set.vectors.is_cached)
        return original_fit(training_set, estimator)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    assert not engagement.engagement_logistic_coefficients(
        spark, write_inputs(store)
    ).isEmpty()
    assert cache_states == [True]
