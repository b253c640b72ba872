"""Reader for agent-run log files: one JSON object per file with nested steps.

Produces the ``agent_traces`` table shape.  Tool arguments and outputs are
nested JSON in the files and are kept as JSON text (a string field in the
read schema receives the raw text of an object); times go through the
tolerant timestamp rule; the trace id is a stable hash of the file path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from invoicelake.functions.casts import to_timestamp_ntz

STEP_SCHEMA = StructType(
    [
        StructField("step_number", LongType()),
        StructField("tool_name", StringType()),
        StructField("arguments", StringType()),
        StructField("output", StringType()),
        StructField("duration_ms", DoubleType()),
        StructField("success", BooleanType()),
    ]
)

LOG_SCHEMA = StructType(
    [
        StructField("case_id", StringType()),
        StructField("question", StringType()),
        StructField("started_at", StringType()),
        StructField("finished_at", StringType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
        StructField("final_answer", StringType()),
        StructField("steps", ArrayType(STEP_SCHEMA)),
    ]
)


def read_trace_logs(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    logs = (
        spark.read.schema(LOG_SCHEMA)
        .option("multiLine", True)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .json(folder)
    )
    steps = F.transform(
        F.coalesce(F.col("steps"), F.array()),
        lambda s: F.struct(
            s["step_number"].cast("int").alias("step_number"),
            s["tool_name"].alias("tool_name"),
            s["arguments"].alias("arguments"),
            s["output"].alias("output"),
            s["duration_ms"].alias("duration_ms"),
            s["success"].alias("success"),
        ),
    )
    return logs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("trace_id"),
        "case_id",
        "question",
        to_timestamp_ntz(F.col("started_at")).alias("started_at"),
        to_timestamp_ntz(F.col("finished_at")).alias("finished_at"),
        "status",
        "error",
        "final_answer",
        steps.alias("steps"),
    )
