"""Read-only reports on the feeds and the vote count.

Each report is a function of ``(spark, data_dir)`` that loads the tables and passes them to a
DataFrame transformation in the same module, which can also be used on its own.
"""
