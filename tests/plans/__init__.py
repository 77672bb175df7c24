"""Tests for `tillstone.plans`."""
