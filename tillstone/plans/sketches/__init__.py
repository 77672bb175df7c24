"""Approximate aggregations using fixed-size sketches, where exact results would shuffle every distinct value."""
