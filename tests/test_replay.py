"""The wave replay equals the plain day-by-day loop, with and without a binding cap."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import data_dir
from tributa.plans import replay
from tributa.sources.tables import load


@pytest.mark.parametrize(
    "window, cap",
    [
        ("received_at < timestamp'2024-07-10'", 80),
        ("received_at >= timestamp'2024-10-02' and received_at < timestamp'2024-10-09'", 2),
    ],
)
def test_waves_equal_day_by_day(spark, window, cap):
    t = load(spark, data_dir("sf0.01"))
    answers = t.responses.filter(window)
    waves_report, waves_ledger = replay.replay_by_waves(t.vouchers, t.issuers, answers, tempfile.mkdtemp(), cap=cap)
    days_report, days_ledger = replay.replay_by_day(t.vouchers, t.issuers, answers, tempfile.mkdtemp(), cap=cap)
    assert sorted(waves_report.collect()) == sorted(days_report.collect())
    assert sorted(map(tuple, waves_ledger.collect())) == sorted(map(tuple, days_ledger.collect()))


def test_many_answer_days_take_no_more_steps(spark):
    """With a binding cap, the answers of an issuer reach over many days; the tables written are those of a single day."""
    t = load(spark, data_dir("sf0.001"))
    days = {"one": t.responses.filter("received_at < timestamp'2024-07-02'"), "all": t.responses}
    folders = {name: tempfile.mkdtemp() for name in days}
    for name, answers in days.items():
        replay.replay_by_waves(t.vouchers, t.issuers, answers, folders[name], cap=2)
    written = [{n for n in os.listdir(f) if not n.startswith(("_", "."))} for f in folders.values()]
    assert written[0] == written[1]
