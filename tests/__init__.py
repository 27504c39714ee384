"""Tests for the library. All stores, items and customers are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
