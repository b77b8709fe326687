"""Versions of vehicles against plain Python."""

import os
from itertools import groupby

import pytest

from stratum.plans import jobs
from stratum.plans import registrations as reg

BUSINESS = [name for name, _, _ in reg.FIELDS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vehicle_history(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lay = jobs.layers(spark, path)
    loads = {}
    for r in reg.typed_rows(lay.bronze, lay.ctx, keep_text=True).where("dol_vehicle_id IS NOT NULL").collect():
        order = (r.source_row_index, r.source_file_name or "", r.raw_row)
        key = (r.dol_vehicle_id, r.ingestion_timestamp)
        if key not in loads or order > loads[key][0]:
            loads[key] = order, tuple(r[c] for c in BUSINESS)
    expected = []
    for vehicle, group in groupby(sorted(loads), key=lambda k: k[0]):
        versions = []
        for key in group:
            if not versions or versions[-1][0] != loads[key][1]:
                versions.append((loads[key][1], key[1]))
        ends = [start for _, start in versions[1:]] + [None]
        expected += [(*values, k + 1, start, end, end is None) for k, ((values, start), end) in enumerate(zip(versions, ends))]
    found = jobs.vehicle_history(spark, path)
    key = lambda r: (r[BUSINESS.index("dol_vehicle_id")], r[len(BUSINESS)])
    assert sorted((tuple(r) for r in found.collect()), key=key) == expected
    assert any(r[len(BUSINESS)] > 1 for r in expected)
    current = {r.dol_vehicle_id: tuple(r[c] for c in BUSINESS) for r in found.where("is_current").collect()}
    silver = {r.dol_vehicle_id: tuple(r[c] for c in BUSINESS) for r in lay.silver.where("dol_vehicle_id IS NOT NULL").collect()}
    assert current == silver
