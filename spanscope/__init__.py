"""spanscope: Spark-native analytics over distributed-tracing spans and request logs.

Span messages arrive as JSON records on a topic (or as a table with the topic's
record layout).  The package decodes them into a typed span table and offers
composable DataFrame -> DataFrame operators for filtering, hourly reports,
trace-level summaries, data-quality checks and Structured Streaming jobs.
Every operator is built from Spark's own expressions so that Catalyst can prune,
push down and code-generate the work.
"""

__version__ = "0.1.0"
