"""The pipeline stages as Structured Streaming services.

A service is a chain of streaming queries, because Spark does not allow another stateful operator after a custom
stateful operator in the same query. Each query reads the stored output of the previous one.

- **Ingestion** validates incoming rows against the current catalogue, quarantines those that cannot be applied, and
  maintains the clock. It sends the clock downstream as *heartbeats*, rows with no data; only these advance a watermark.
- **Buffer state** holds rows, in many small groups, until the clock shows that no earlier rows can still arrive.
- **History state** is one small entry per track or recording, used only to look up what preceded an aggregated chunk.

Each service therefore matches its batch job for on-time rows, regardless of micro-batch boundaries or
restarts, and no query sends all of a high-volume recording's rows to a single task.
"""
