"""Complete jobs over a folder of tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs with
their declared schemas and returns the result DataFrame. Jobs that publish
a table (a snapshot, a quarantine table, a stream's output) write it to a
new folder under the session's ``spark.checkpoint.dir`` and return it read
back from there, so the returned DataFrame has a short lineage.
"""
