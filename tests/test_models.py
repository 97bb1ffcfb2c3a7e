from collections import Counter

import pytest

from paperlake import jobs


def test_topic_mixtures_are_distributions(spark, sf_dir):
    mixtures = jobs.topic_clusters(spark, sf_dir, k=5).collect()
    assert sum(r.topic_mixture is not None for r in mixtures) > 0.9 * len(mixtures)
    for r in mixtures:
        if r.topic_mixture is None:
            assert r.top_topic is None and r.topic_terms is None
            continue
        assert len(r.topic_mixture) == 5 and len(r.topic_terms) == 8
        assert sum(r.topic_mixture) == pytest.approx(1.0, abs=1e-6)
        assert r.topic_mixture[r.top_topic] == max(r.topic_mixture)


def test_forecast_covers_horizon_for_every_category(spark, sf_dir, duck):
    got = jobs.paper_volume_forecast(spark, sf_dir, horizon=12).collect()
    cats = {r[0] for r in duck.sql(
        "SELECT DISTINCT f.category_id FROM stored_papers f JOIN stored_categories c USING (category_id)"
    ).fetchall()}
    per_cat = Counter(r.category_id for r in got)
    assert set(per_cat) == cats and set(per_cat.values()) == {12}
    assert all(r.forecast_papers >= 0 for r in got)
