"""Tests for writing to JDBC databases and other external sinks."""

import uuid
from contextlib import closing

import pytest
from pyspark.errors import StreamingQueryException

from heatline.jobs import delivery
from heatline.sinks.connectors import Connector
from heatline.sinks.database import MAX_CONNECTIONS, DatabaseTable
from tests.comparing import collect_sorted_rows
from tests.deliveries import StreamingJobHarness
from tests.odd_feeds import write_rows


@pytest.fixture
def url(spark, tmp_path):
    """Create a sensor table in in-memory Derby, which ships with Spark and needs no port."""
    java = spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    with closing(
        java.sql.DriverManager.getConnection(f"{jdbc_url};create=true")
    ) as connection:
        statement = connection.createStatement()
        statement.execute(
            "CREATE TABLE sensor (id VARCHAR(900) PRIMARY KEY, temperature DOUBLE, "
            "CONSTRAINT plausible CHECK (temperature < 200 OR id = 'known'))"
        )
        statement.execute("INSERT INTO sensor VALUES ('known', 1), ('retired', NULL)")
    return jdbc_url


def test_upserts_last_line_per_sensor(spark, url, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, delivery.upsert_into_database, url=url
    )
    harness.lines("known,9,2", "known,1,3", "it's é,1,4", "known,1,ERR").run()
    table_df = harness.lose_last_commit().lines("it's é,0,5", ",0,6").run()
    assert collect_sorted_rows(table_df) == [
        ("", 6.0),
        ("it's é", 5.0),
        ("known", 3.0),
        ("retired", None),
    ]
    assert collect_sorted_rows(harness.table("quarantine"), "outcome") == [
        ("bad_temperature",)
    ]


def test_upsert_accepts_max_length_id(spark, url, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, delivery.upsert_into_database, url=url
    )
    assert ("x" * 900, 2.0) in collect_sorted_rows(
        harness.lines(f"{'x' * 900},1,2").run()
    )


@pytest.mark.parametrize("odd_id", ["plain", "it's", "back\\"])
def test_range_partitioned_read_returns_each_row_once(spark, url, odd_id):
    rows = [
        (f"{prefix}{n}", float(n)) for prefix in ("a", odd_id, "z") for n in range(50)
    ]
    table = DatabaseTable(spark, url, "sensor")
    table.upsert(
        spark.createDataFrame(rows, "sensor_id string, temperature double").coalesce(1)
    )
    result_df = table.read(rows_per_task=5)
    assert collect_sorted_rows(result_df) == sorted(
        [*rows, ("known", 1.0), ("retired", None)]
    )
    assert 10 <= result_df.rdd.getNumPartitions() <= MAX_CONNECTIONS


def test_rejected_batch_rolls_back_and_drops_staging_table(spark, url, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, delivery.upsert_into_database, url=url
    )
    with pytest.raises(StreamingQueryException, match="PLAUSIBLE"):
        harness.lines("known,1,2", "new,1,255").run()
    assert collect_sorted_rows(DatabaseTable(spark, url, "sensor").read()) == [
        ("known", 1),
        ("retired", None),
    ]
    tables_df = spark.read.jdbc(url, "SYS.SYSTABLES").where("TABLETYPE = 'T'")
    assert collect_sorted_rows(tables_df, "TABLENAME") == [("SENSOR",)]


def test_target_is_parsed_into_format_and_options():
    kafka_options = {"kafka.bootstrap.servers": "a:1", "topic": "out"}
    assert Connector.at("kafka://a:1/out") == Connector("kafka", kafka_options)
    assert Connector.at("es?es.resource=sensor") == Connector(
        "es", {"es.resource": "sensor"}
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (delivery.keep_last_values, [("a", "2.0"), ("a", "4.0"), ("b", "3.0")]),
        (
            delivery.relay_topic,
            [
                (f"SensorReading({fields}.0)",)
                for fields in ("a,0,1", "a,0,2", "a,0,4", "b,0,3")
            ],
        ),
    ],
)
def test_target_receives_changes_from_each_batch(spark, tmp_path, job, expected):
    harness = StreamingJobHarness(
        spark, tmp_path, job, target=f"json?path={tmp_path}/target"
    )
    harness.messages((0, 0, b"a,0,1"), (1, 0, b"a,0,2"), (2, 0, b"b,0,3")).run()
    harness.messages((2, 0, b"b,0,3"), (3, 0, b"a,0,4")).run()
    assert collect_sorted_rows(spark.read.json(f"{tmp_path}/target")) == expected


def test_target_receives_documents_from_every_run(spark, tmp_path):
    source = tmp_path / "lines.parquet"
    target = tmp_path / "target"
    write_rows(source, "seq line", [(0, "s,+07,39"), (1, "s")])
    for _ in range(2):
        delivery.index_sensor_lines(
            spark, str(source), str(tmp_path), f"json?path={target}"
        )
    assert (
        collect_sorted_rows(spark.read.json(str(target)), "id", "ts", "temp")
        == [("s", "7", "39.0")] * 2
    )
