"""Tests for the vidlake library."""

import pytest

pytest.register_assert_rewrite("tests.properties")
