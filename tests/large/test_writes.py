from starloom.folders import Folder
from starloom.session import small_splits

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def test_hashed_keys_compress_to_near_16_bytes_each(spark, warehouse):
    keys = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    (folder,) = warehouse.write("keys", keys).folders
    assert Folder(spark, folder).size() < 24 * 20_000


def test_small_splits_resets_only_when_outermost_context_exits(spark):
    with small_splits(spark):
        with small_splits(spark):
            pass
        assert spark.conf.get(SPLIT_BYTES) == "16m"
    assert spark.conf.get(SPLIT_BYTES, None) is None


def test_small_splits_preserves_configured_split_size(spark, configure):
    configure({SPLIT_BYTES: "1g"})
    with small_splits(spark):
        assert spark.conf.get(SPLIT_BYTES) == "1g"
    assert spark.conf.get(SPLIT_BYTES) == "1g"
