"""Stored tables may be one file or a folder of part files, and links may form long chains."""

from folders import data_root
from windvane.operators.graph import connected_components
from windvane.plans import relay
from windvane.streaming import jobs


def test_streams_read_a_folder_of_part_files(spark, tmp_path):
    single = data_root("sf0.001")
    spark.read.parquet(f"{single}/envelopes.parquet").repartition(3).write.parquet(f"{tmp_path}/envelopes.parquet")
    for job in (relay.relay_messages, jobs.stream_topic_throughput):
        one, many = job(spark, single), job(spark, str(tmp_path))
        assert one.count() > 0
        assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(150).selectExpr("id as a", "id + 1 as b")
    found = connected_components(chain).collect()
    assert len(found) == 151 and {r.component for r in found} == {0}
