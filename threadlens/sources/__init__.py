"""Reading and writing: schemas, raw dumps, stored tables and report files."""
