"""The end-to-end pipeline, from extracts to serving tables, as a single resumable run."""
