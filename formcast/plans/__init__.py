"""Named jobs: each reads the input tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  Jobs
whose purpose includes writing tables write them below the session's
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""
