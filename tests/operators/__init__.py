"""Tests for `tillstone.operators`."""
