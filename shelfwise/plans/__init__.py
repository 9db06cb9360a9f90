"""Runnable jobs.  Each job takes ``(spark, tables_dir)`` plus an optional
``ReportConfig`` and returns a DataFrame; jobs that maintain tables also
write them under the session's shared folder (or a folder given to them)."""
