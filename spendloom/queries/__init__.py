"""Built-in queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that wrap a job run it against a new scratch warehouse and return its stored output.
To maintain persistent tables, call the jobs in `spendloom.plans` with your own warehouse.

Dates and other settings are keyword arguments. Their defaults assume data that ends on 14 March 2024.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from spendloom.functions.frames import with_columns
from spendloom.sources.inputs import Inputs
from spendloom.sources.warehouse import Warehouse

LAST_USAGE_DAY = date(2024, 3, 14)
TODAY = date(2024, 3, 15)


def prepare_scratch_run(
    spark: SparkSession, data_dir: str, map_tags: bool = True
) -> tuple[Inputs, Warehouse]:
    """Return the inputs in `data_dir` and a new scratch warehouse. If `map_tags` is false, parent keys are set to null."""
    inputs = Inputs(spark, data_dir)
    if not map_tags:
        inputs = inputs.with_tables(
            tag_keys=with_columns(inputs["tag_keys"], parent_key="string(NULL)")
        )
    return inputs, Warehouse.scratch(spark)
