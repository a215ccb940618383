"""Helpers that build test tables and compare results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
