"""Tests for `tillstone.streaming`."""
