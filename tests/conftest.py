from sessions import scratch_dir, spark, tables_dir

__all__ = ["scratch_dir", "spark", "tables_dir"]
