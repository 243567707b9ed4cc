"""Job tests that run against the stored sample tables and small edge-case tables."""

import pytest

pytest.register_assert_rewrite("tests.support")
