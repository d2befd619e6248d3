"""Test data builders and pure Python reference implementations of the business rules."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
