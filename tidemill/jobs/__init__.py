"""Ready-made jobs over a folder of the monitored-file tables; each takes ``(spark, data_dir)``."""
