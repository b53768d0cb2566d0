"""quire: a Spark-native document ingestion engine.

It turns an inbox of mixed files into analysis-ready tables: it detects and
routes files by type, converts prose to Markdown and cuts it into heading-aware
chunks, recovers typed tables from report-style workbooks and profiles them,
opens those tables to read-only SQL, and keeps a ledger of what arrived and how
each file ended.  Every step is a DataFrame-to-DataFrame operator, so one plan
handles the whole corpus at once, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
