"""Jobs that compose operators over the tables in a data directory.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that persist state or
publish tables also accept ``store_dir``. Pass the same directory again to resume; if it is omitted,
they use a temporary store that lasts for the lifetime of the application.
"""
