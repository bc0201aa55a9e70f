"""Batch jobs. Each takes ``(spark, data_dir)`` plus keyword options and returns a DataFrame.

Jobs that write output take ``out_dir``. If it is omitted, each run writes to a new subdirectory of
the cluster's shared directory.

A *valid cell* is a row inside the scatter gate whose three markers are finite. Unless a job states
that it counts events, every row is counted, including duplicates and older versions of an event.
Ids and names are compared verbatim, and a null id matches nothing.
"""
