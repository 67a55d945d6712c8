"""Ready-to-run jobs, which wire operators and streaming jobs to named inputs and outputs.

Each job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that
write output also take ``out_dir``. Rerunning with the same directory overwrites the previous output
or, for a streaming job, processes only new input.

A streaming job's function stops once all available input is processed. The matching ``*_job``
function builds the same job for :func:`tallyweir.plans.operations.start_jobs` to run continuously.

The ``*_sql`` modules hold equivalent DuckDB reference queries, which the tests compare against.
"""
