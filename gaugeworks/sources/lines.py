"""Convert text files into a single table of numbered lines.

Text is first split into line-aligned blocks so that large files can be processed in parallel.
Before that split, use only plain column functions: every higher-order function copies the entire
row, and a few copies of a 200 MiB file exhaust executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.text import count_lines, split_lines
from gaugeworks.operators.frames import with_columns_evaluated_once

CHARS_PER_BLOCK = 256 * 1024

_BLOCK_PATTERN = rf"(?s).{{1,{CHARS_PER_BLOCK}}}+[^\r\n]*+\r?\n?|\A\z"


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance partitions if there are too few input files to occupy half of the cores.

    Tables with many input files keep their scan partitioning and avoid a shuffle.
    """
    # Take only the length of the JVM array; fetching its entries costs one Py4J call each.
    n_files = len(df._jdf.inputFiles())
    has_enough_files = 2 * n_files >= df.sparkSession.sparkContext.defaultParallelism
    return df if has_enough_files and n_files > 1 else df.hint("rebalance", *keys)


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Replace each file's ``text`` with one row per ``block``, starting at ``first_line_no``.

    A file without text produces one empty block so that every file appears in the output.
    """

    def append_next_start(acc: Column, block: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + count_lines(block) - 1)

    blocks = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(_BLOCK_PATTERN), 0
    )
    all_but_last = F.slice("blocks", 1, F.size("blocks") - 1)
    start_line_nos = F.aggregate(all_but_last, F.array(F.lit(1)), append_next_start)
    numbered_blocks = F.inline(F.arrays_zip(start_line_nos, "blocks")).alias(
        "first_line_no", "block"
    )
    return with_columns_evaluated_once(files, blocks=blocks).select(
        *files.drop("text").columns, numbered_blocks
    )


def explode_lines(
    blocks: DataFrame, file_id_col: str, *extra_columns: str
) -> DataFrame:
    """Explode blocks into one row per ``line``, with its ``line_no`` and ``extra_columns``.

    Empty lines are dropped, except that the first line of each block is always retained.
    """
    block_keys = (file_id_col, "first_line_no")
    rebalanced = repartition_if_few_files(
        blocks.select(*block_keys, *extra_columns, "block"), *block_keys
    )
    lines = rebalanced.select(
        "*", F.posexplode(split_lines("block")).alias("offset", "line")
    )
    return lines.filter("line != '' OR offset = 0").selectExpr(
        file_id_col, *extra_columns, "bigint(first_line_no + offset) AS line_no", "line"
    )
