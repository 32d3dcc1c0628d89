"""meteoflow: a PySpark library that turns daily nested JSON weather snapshots into
clean L0 tables, typed L1 views, incremental marts, dashboard reports and alert digests.

Every operator is a function from DataFrames (or Columns) to DataFrames (or Columns);
only the modules in ``sources`` and the daily run touch storage.
"""

__version__ = "0.1.0"
