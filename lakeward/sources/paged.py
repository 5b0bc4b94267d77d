"""Sources that hand out their rows page by page, such as report and CRM interfaces.

Each slice of the source (a month, an account) is a partition of its own. Its task asks for one page
after the other and passes the rows on as they come, so that it never holds more than a page. A slice
whose task is lost is asked for again from its first page.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Gets a slice and the mark of the wanted page (None at first); returns the rows, as tuples, and the
#: mark of the next page, or None after the last.
Fetch = Callable[[Any, Any], tuple[list[tuple], Any]]


def read_pages(spark: SparkSession, slices: list, fetch: Fetch, schema: str) -> DataFrame:
    """All rows of all ``slices``, with the columns of ``schema``, the ``slice`` as text and the
    ``page_number`` within it, from 1. A page that cannot be fetched fails the task, which Spark repeats."""
    source_name = f"pages_{uuid.uuid4().hex[:12]}"

    class Reader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return [InputPartition(one) for one in slices]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            mark, number = None, 0
            while number == 0 or mark is not None:
                rows, mark = fetch(partition.value, mark)
                number += 1
                for row in rows:
                    yield (*row, str(partition.value), number)

    class Pages(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return f"{schema}, slice string, page_number int"

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    spark.dataSource.register(Pages)
    return spark.read.format(source_name).load()
