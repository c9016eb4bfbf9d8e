"""End-to-end jobs.  Functions named ``run_*`` take ``(spark, tables_folder)``."""
