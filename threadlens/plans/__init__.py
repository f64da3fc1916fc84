"""Batch pipelines that chain operators into materialised stages and can resume after a restart."""
