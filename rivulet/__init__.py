"""rivulet: a returned-revenue query kept up to date as order rows arrive, on Spark.

The library turns order tables into a tagged, sliced and shuffled replay
stream, parses the stream back into typed tables, joins the four tables as
rows arrive in any order, emits running lost-revenue totals as a changelog,
and reconciles the streamed answer with a batch one.

Subpackages:
    sources    readers and writers for tables, replay text and changelogs
    functions  column expressions: text splitting, exact number and date
               parsing, number formatting, money, match messages
    operators  DataFrame-to-DataFrame building blocks: record parsing,
               routing, join chain, ordered scans, numbering, matching,
               changelog compaction and data-quality checks
    plans      batch jobs over a folder of tables
    streaming  Structured Streaming jobs with checkpoints and sinks
"""

__version__ = "0.1.0"
