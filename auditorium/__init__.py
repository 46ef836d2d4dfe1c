"""auditorium: community, review and chat analytics on Spark DataFrames.

The package turns stored service responses (group-member listings, friend
lists, photo listings, review pages and chat updates) into clean tables and
reports. Everything is expressed with the DataFrame API so Catalyst plans the
joins, aggregations and shuffles; Python runs on executors only where HTML
has to be parsed or files fetched.

Layout:

* ``sources``   – readers that parse raw responses into typed rows.
* ``functions`` – Column-level helpers (numerals, dates, links, text).
* ``operators`` – DataFrame -> DataFrame building blocks.
* ``plans``     – complete jobs and reports over a folder of tables.
* ``streaming`` – the continuous chat-reply job.
"""

__version__ = "0.1.0"
