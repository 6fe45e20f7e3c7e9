"""Jobs: each reads the input tables from a folder and returns its result.

Every job is a function of ``(spark, base_dir)``; ``base_dir`` holds the
tables ``quotes``, ``quote_lines`` and ``companies`` as Parquet. Jobs that
produce files write them under the session's shared working folder (see
``tickertape.session.work_dir``) and replace earlier output.
"""
