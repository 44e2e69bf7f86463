"""taskscope: analytics over the audit tables of a business-process server, on Spark.

The package reduces versioned task and process variables to their latest values,
joins them with tasks, audit dates, node-log SLA dates and potential owners into a
task inbox, serves named queries with nested filters, sorting and paging, builds
per-user task event feeds, loads work-item JSON payloads in bulk, judges task skip
requests, reconciles deployment inventories of a server fleet, and keeps latest
values and feeds current with Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function; ``taskscope.jobs``
wires them to tables read from a folder of Parquet files.
"""

__version__ = "0.1.0"
