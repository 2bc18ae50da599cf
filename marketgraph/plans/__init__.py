"""Named jobs ``(spark, tables_dir) -> DataFrame`` over a dataset folder, with reference SQL."""
