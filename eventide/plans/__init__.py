"""Ready-to-run jobs over a folder of input tables.

Each public function takes ``(spark, root)``, where ``root`` is the folder
holding the ``<table>.parquet`` inputs, and returns a lazy DataFrame.
"""
