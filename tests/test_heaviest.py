"""The heaviest ball against measuring every pair."""

import numpy as np
import pandas as pd
import pytest

from popcover.operators import heaviest


@pytest.mark.parametrize("radius,few", [(0.5, 4096), (0.5, 5), (0.0, 5)])
def test_equals_all_pairs(spark, radius, few):
    r = np.random.default_rng(4)
    xy = np.unique(np.vstack([np.round(r.normal(0, 1, (1500, 2)), 1), [[-40, 60]]]), axis=0)  # rounded, so that balls tie
    cid, weight = r.permutation(len(xy)), r.integers(1, 4, len(xy))
    locs = spark.createDataFrame(pd.DataFrame({"cid": cid, "x": xy[:, 0], "y": xy[:, 1], "weight": weight})).repartition(3)
    dx, dy = (a[:, None] - a for a in xy.T)
    inside = np.sqrt(dx * dx + dy * dy) <= radius
    packed = heaviest.pack(locs)
    for centers in ([], [(0, 0.1, 0.2)]):
        near = [np.sqrt((xy[:, 0] - x) ** 2 + (xy[:, 1] - y) ** 2) <= 1.5 for _, x, y in centers]
        ball = inside @ np.where(np.any(near, axis=0) if near else False, 0, weight)
        i = min(range(len(xy)), key=lambda i: (-ball[i], cid[i]))
        assert heaviest.heaviest(packed, radius, centers, 1.5, few) == (cid[i], *xy[i], ball[i])
        if radius:
            assert heaviest.most_weight(packed, radius, centers, 1.5) >= ball[i]
