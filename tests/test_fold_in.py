"""Factors for new listeners, solved from fixed recording factors."""

import numpy as np
from encore.plans import serving


def test_new_listeners_are_served_as_well_as_by_popularity(spark, sf001):
    got = {r.model: r for r in serving.als_fold_in_new_listeners(spark, sf001).collect()}
    assert got["als"].n_users == got["popularity"].n_users > 50
    assert got["als"].map >= 0.9 * got["popularity"].map > 0
