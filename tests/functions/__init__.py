"""Tests for `tillstone.functions`."""
