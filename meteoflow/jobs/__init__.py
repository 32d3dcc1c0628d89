"""Ready-to-run jobs: each takes ``(spark, data_dir)``, reads the named tables under
``data_dir`` and returns the job's result as a DataFrame, with the job's standard
parameters.  Run times (``load_dt``, ``load_process_dt``) are one clock reading per job.
"""
