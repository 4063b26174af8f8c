"""The review rule sheet exported as CSV.

The sheet's row order breaks ties between rules.  When the export has no
``rule_order`` column, the position is taken from the file itself: a
multi-line CSV file is read by a single task in file order, so a
monotonically increasing id assigned right after the read follows the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType



def read_rules_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The rule sheet at ``path`` with every cell as text and a ``rule_order``.

    ``columns`` lists the header's column names (default: the sheet's usual
    layout, with or without a leading ``rule_order``).
    """
    header = spark.read.option("header", True).option("multiLine", True).csv(path).columns
    names = columns or header
    schema = StructType(
        [StructField(c, LongType() if c == "rule_order" else StringType(), True) for c in names]
    )
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if "rule_order" not in names:
        df = df.withColumn("rule_order", F.monotonically_increasing_id())
    return df.select("rule_order", *[c for c in names if c != "rule_order"])
