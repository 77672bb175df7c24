"""Tests for `tillstone.sources`."""
