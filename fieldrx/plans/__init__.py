"""End-to-end jobs that read the input tables and produce a result.

Every job is called as ``job(spark, data)``, where ``data`` is a data folder or a ``Tables`` object,
and takes optional ``settings``. Jobs that write output also take an ``output_dir``, which defaults
to a new folder under ``spark.checkpoint.dir``. The ``.sql`` file next to each job contains the
equivalent query in plain SQL.

In all jobs, "the year" and "the quarter" are the trailing 52 and 13 weeks through the data week.
Facts are summed as delivered: duplicates are not removed, negative amounts are reversals and
null amounts count as 0. Every recorded call is counted, regardless of status.
"""
