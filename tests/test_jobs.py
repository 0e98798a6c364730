"""Jobs that write their results, the Kafka record mapping and the native stream."""

import os

from eventide.operators.ingest import parse_timed_words
from eventide.plans import codes
from eventide.sources.tables import read_table, read_text_lines
from tests.compare import spark_rows
from tests.conftest import data_root

SF = "sf0.001"


def test_route_partition_writer_places_routes(spark, scratch):
    src = os.path.join(data_root(), SF)
    out = codes.run_code_route_partition(spark, src, os.path.join(scratch, "routes"), partitions=5)
    back = spark.read.parquet(out)
    assert spark_rows(back.select("side", "id", "code", "route")) == spark_rows(codes.code_route_partition(spark, src))


def test_text_lines_keep_order_and_empty_lines(spark, scratch):
    folder = os.path.join(scratch, "socket")
    os.makedirs(folder)
    # made-up socket text landed as one file
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("a b\n\n  x\t \n名字\n")
    rows = [(r.line_no, r.line) for r in read_text_lines(spark, folder).orderBy("line_no").collect()]
    assert rows == [(1, "a b"), (2, ""), (3, "  x\t "), (4, "名字")]
