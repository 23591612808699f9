"""Fact operators: collect, dedupe, coarsen, union, blend (join and window), roll up, checks."""
