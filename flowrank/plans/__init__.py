"""End-to-end jobs: each reads a folder of tables and returns its result.

Every job function takes ``(spark, folder)``: the folder holds one Parquet
table per input (``number_lines``, ``number_feed``, ``link_lines``,
``label_lines``, ``score_lines``). Jobs that write files or keep streaming
state do so in a fresh folder under the session's shared checkpoint folder and
return the result read back from what they wrote.
"""
