"""Test helpers for building synthetic input and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
