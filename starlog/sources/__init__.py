"""Readers and writers: the project's Parquet tables, delivered text lines,
zip archives of delivery files, and the space-separated triplet and
prediction text files."""
