"""Row-level functions that need no shuffle and support both batch and streaming DataFrames."""
