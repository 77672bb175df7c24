"""Models trained on lake data. Predictive models are evaluated on held-out data and report their metrics."""
