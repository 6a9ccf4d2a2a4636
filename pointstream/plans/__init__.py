"""Jobs: the analytics tasks and reports as runnable functions of (spark, root).

``root`` is a folder holding the input tables as ``<name>.parquet``. Each job
reads its tables, runs its operators, writes what the task stores, and returns
the stored result read back as a DataFrame.
"""
