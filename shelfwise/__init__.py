"""shelfwise: marketplace sales, demand and inventory analytics on Spark.

Every report is a function from DataFrames to a DataFrame built from Spark's
built-in operators, so Catalyst plans it and the cluster runs it.  The
subpackages are:

* ``sources``   - table schemas, readers and table writers (sinks)
* ``functions`` - column expressions: calendars, brand names, growth, formats
* ``operators`` - relational building blocks (catalog, sales, forecast, plan,
                  inventory, orders, data quality, sketches)
* ``plans``     - the runnable jobs: each takes ``(spark, tables_dir)``
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

from shelfwise.config import ReportConfig

__all__ = ["ReportConfig"]
