"""The topic archive over several made-up deliveries."""

from __future__ import annotations

import os

from heatwindow.plans.archive import TopicArchive
from tests.builders import topic_frame

DAY = 86400.0


def test_repeated_deliveries_and_late_records(spark, scratch):
    first = topic_frame(spark, [(b"k", b"20", 0, 0, 5.0), (b"k", b"x", 0, 1, 6.0), (b"k", b"21", 1, 0, DAY), (b"k", b"20", 0, 0, 5.0)])
    second = topic_frame(spark, [(b"k", b"22", 0, 2, 7.0), (b"k", b"21", 1, 0, DAY)])
    archive = TopicArchive(f"{scratch}/archive")
    for delivery, records in enumerate((first, second, first)):
        archive.load(records, delivery)
    got = sorted((r.delivery, r.day.day, r.n_added, r.n_quarantined, r.n_total) for r in archive.report(spark).collect())
    assert got == [(0, 2, 1, 1, 1), (0, 3, 1, 0, 1), (1, 2, 1, 0, 2)]
    assert sorted(r.payload for r in archive.read(spark).where("day = '2026-03-02'").collect()) == ["20", "22"]
    # The second delivery added files to one day only.
    assert [x for x in os.listdir(f"{scratch}/archive/readings/delivery=1") if x.startswith("day")] == ["day=2026-03-02"]
