"""Shared Spark session and sample data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallywick.config import MASKING_KEY_CONF
from tallywick.operators.skew import MIN_ROWS_CONF
from tallywick.session import build_session
from tallywick.sources.scratch import SHARED_FOLDER_SETTING
from tests.support.awkward import make_edge_case_bank
from tests.support.bank import DEMO_MASKING_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset and a low hot-key threshold to expose time zone and skew bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
            MIN_ROWS_CONF: "20",
            MASKING_KEY_CONF: DEMO_MASKING_KEY,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample bank data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the tables from ``make_edge_case_bank`` and return their directory."""
    return make_edge_case_bank().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def compact_early(monkeypatch):
    """Lower the compaction threshold to two writes so that short tests also exercise compaction."""
    monkeypatch.setattr("tallywick.sources.table.COMPACT_AFTER_WRITES", 2)
