"""Readers and writers: declared table schemas, HTML tables, the enriched CSV folder."""
