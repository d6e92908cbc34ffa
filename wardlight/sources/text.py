"""Read text files of any size and count in parallel, numbering lines without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.frames import aggregate
from wardlight.sources.folders import Location

# At Spark's default split size, this is over 100 TB of text and a broadcast of about 200 MB.
MAX_BROADCAST_SPLITS = 1_000_000

_SPLIT_KEYS = ["file_path", "split_start"]
_CUMULATIVE_FILE_WINDOW = "OVER (PARTITION BY file_path ORDER BY split_start)"
# monotonically_increasing_id stores the row index within a task in its lower 33 bits.
_TASK_BASE = "(last >> 33 << 33)"


class TextFiles:
    """LF-delimited text files, read by a single scan. A CR before the LF stays in the line.

    Spark assigns consecutive row ids within a split but leaves gaps between splits. One extra pass
    counts the rows per split to compute the offsets that convert ids to line numbers. For a single
    file, the optimizer prunes that pass if the line number is unused.
    """

    def __init__(self, files: Sequence[Location]):
        spark = _with_pinned_splits(files[0].spark)
        text_df = spark.read.text([file.path for file in files], lineSep="\n")
        total_bytes = text_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
        split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        self._few_splits = (
            len(files) + total_bytes // split_bytes <= MAX_BROADCAST_SPLITS
        )
        self._is_header = "serial = 0" if len(files) == 1 else "line_no = 1"
        self._scanned = text_df.selectExpr(
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )

    def lines(self) -> DataFrame:
        """Return each line's ``file_path``, 1-based ``line_no``, ``line_text`` and ``is_header``."""
        splits_df = aggregate(
            self._scanned, _SPLIT_KEYS, {"size": "count(*)", "last": "max(serial)"}
        )
        return self._numbered(self._scanned, splits_df)

    def numbered_lines(self, condition: str, output_col: str) -> DataFrame:
        """Return non-header lines matching ``condition``, numbered per file in ``output_col``."""
        split_aggs = {
            "size": "count(*)",
            "last": "max(serial)",
            "chosen": "count_if(is_chosen)",
            "starts_chosen": "min(serial) <=> min(IF(is_chosen, serial, NULL))",
        }
        last_match_id = f"{_TASK_BASE} - 1 + sum(chosen) OVER (PARTITION BY {_TASK_BASE} ORDER BY last)"
        running_match_count = f"sum(chosen - int(split_start = 0 AND starts_chosen)) {_CUMULATIVE_FILE_WINDOW}"
        splits_df = aggregate(
            self._scanned.withColumn("is_chosen", F.expr(condition)),
            _SPLIT_KEYS,
            split_aggs,
        )
        splits_df = splits_df.selectExpr(
            "*", f"{running_match_count} - ({last_match_id}) AS place_shift"
        )
        matched_df = self._scanned.filter(condition).withColumn(
            "place", F.monotonically_increasing_id()
        )
        numbered_df = self._numbered(
            matched_df, splits_df, f"place + place_shift AS {output_col}"
        )
        return numbered_df.filter("NOT is_header")

    def _numbered(
        self, df: DataFrame, splits_df: DataFrame, *columns: str
    ) -> DataFrame:
        offsets_df = splits_df.selectExpr(
            "*", f"sum(size) {_CUMULATIVE_FILE_WINDOW} - last AS shift"
        )
        offset_expr = "coalesce(shift, raise_error(file_path || ' changed while it was being read'))"
        return (
            df.join(
                F.broadcast(offsets_df) if self._few_splits else offsets_df,
                _SPLIT_KEYS,
                "left",
            )
            .withColumn("line_no", F.expr(f"serial + {offset_expr}"))
            .selectExpr(
                "file_path",
                "line_no",
                "line_text",
                f"{self._is_header} AS is_header",
                *columns,
            )
        )


def _with_pinned_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so file splits are identical across passes as the executor count changes.

    A scan takes its splits from the session that opened the files, whichever session runs it.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    conf_key = "spark.sql.files.minPartitionNum"
    if cloned_session.conf.get(conf_key, None) is None:
        cloned_session.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    return cloned_session
