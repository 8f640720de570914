"""streamtally: word counts, window joins, keyed totals and topic decoding on Spark.

The same DataFrame operators serve batch tables and Structured Streaming inputs:

* ``functions``: column expressions (tokenizer, tumbling windows, Avro frame decoding);
* ``sources`` and ``sinks``: tables with declared schemas, topics, line folders, replays;
* ``operators``: DataFrame-in, DataFrame-out building blocks;
* ``streaming``: stateful streaming jobs (running totals, changelogs, joins, landing);
* ``plans``: the end-to-end jobs, each a function of ``(spark, base folder)``.
"""
