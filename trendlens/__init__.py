"""trendlens: trending analytics over event logs on Spark.

Batch and streaming jobs that turn raw behaviour messages, access-log lines,
sensor readings and text lines into sliding-window rankings, late-data
corrections, windowed sensor statistics and word counts.  Every job is a
DataFrame plan: parsing is column expressions, windows are arithmetic on
epoch milliseconds, rankings are window functions, and the only Python that
runs inside tasks is in connectors and a few bounded per-group helpers.

Sub-packages:

* ``sources``   - declared-schema readers for the raw tables, files, topics,
                  sockets, and the sinks (console, topic, hash store, index).
* ``functions`` - column-expression builders: parsers, tokenizer, number and
                  report formatting.
* ``operators`` - reusable DataFrame operators: arrival-order watermarks,
                  sliding/tumbling/session/count windows, lateness
                  classification, ranking, heavy-hitter sketches.
* ``plans``     - the named jobs, each a function ``(spark, data_dir)``.
* ``streaming`` - the continuous forms of the jobs, with checkpointed state.
"""

__version__ = "0.1.0"
