"""Loading the text files of all four line tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.functions.parse import digits_bigint, label_id_text, link_tokens, strict_bigint
from flowrank.session import new_job_dir
from flowrank.sources.labels import label_rows
from flowrank.sources.lines import read_line_table, table_path
from flowrank.sources.links import link_rows
from flowrank.sources.numbers import integer_values
from flowrank.sources.scores import is_score_line, score_rows
from flowrank.sources.sinks import write_lines


def text_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid lines to typed tables and invalid ones to quarantines; report the lines of each file.

    Returns source, file_name, blank_lines, valid_lines and invalid_lines.
    """
    out = new_job_dir(spark, "text_files_load")
    loads = {
        "number_lines": (strict_bigint("line").isNotNull(), integer_values),
        "link_lines": (link_tokens("line")[1], link_rows),
        "label_lines": (digits_bigint(label_id_text("line")).isNotNull(), label_rows),
        "score_lines": (is_score_line(), score_rows),
    }
    blank = F.col("line").rlike(r"^[ \t]*\z")
    reports = []
    for table, (valid, typed) in loads.items():
        lines = read_line_table(spark, table_path(folder, table))
        typed(lines).write.parquet(f"{out}/{table}")
        kind = F.when(blank, "blank").when(valid, "valid").otherwise("invalid")
        write_lines(lines.where(kind == "invalid"), f"{out}/quarantine/{table}")
        reports.append(lines.select("file_name", kind.alias("kind")).groupBy(F.lit(table).alias("source"), "file_name").agg(
            *[F.count_if(F.col("kind") == k).alias(f"{k}_lines") for k in ("blank", "valid", "invalid")]))
    return reduce(DataFrame.unionByName, reports)
