"""Streaming jobs equal their batch counterparts across a stop and a
restart from the checkpoint, with one micro-batch per arriving load."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from motorlake.streaming import ingest, price_drops


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_hidden_exports_are_refused(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "_x.csv").write_text("URL\nhttps://example.test/1\n")
    with pytest.raises(ValueError, match="_x.csv"):
        ingest.start_stream_ingest(spark, str(landing), str(tmp_path / "raw"), str(tmp_path / "ckpt"), "s", available_now=True)


def test_one_call_finds_the_drops_of_many_ads():
    from decimal import Decimal

    import pandas as pd

    from motorlake.streaming.price_drops import find_drops

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def drops(*rows):
        batch = pd.DataFrame([(u, Decimal(n), str(n), p) for u, n, p in rows], columns=["url", "load_time", "_load_id", "price"])
        return [tuple(r) for found in find_drops((0,), iter([batch]), state) for r in found.itertuples(index=False)]

    state = State()
    assert drops(("a", 1, 5), ("b", 1, 9), ("b", 2, 7), ("b", 2, 8)) == [("b", "2", "1", 9, 8)]
    assert drops(("a", 3, 4), ("b", 2, 1), ("c", 3, 1)) == [("a", "3", "1", 5, 4)]
