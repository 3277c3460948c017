"""End-to-end jobs over a folder of landed tables, each taking
``(spark, data_dir)``, and the warehouse store they maintain. The sibling
``*_sql`` modules hold reference SQL (DuckDB dialect) that states what each
job returns; the tests compare the two."""
