"""Whole jobs.  Each public function takes ``(spark, data_dir)``, reads the
input tables below ``data_dir`` and returns its result as a DataFrame."""
