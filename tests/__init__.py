"""Tests for the airtally library."""

import pytest

pytest.register_assert_rewrite("tests.compare")
